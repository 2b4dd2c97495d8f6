"""Readers and writers for text formats, warehouse tables and incrementally updated tables."""

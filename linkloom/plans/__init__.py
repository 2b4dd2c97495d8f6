"""Utilities for scalable query plans: lineage truncation, and skew-resistant joins and sorting."""

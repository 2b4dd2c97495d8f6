"""File-based batch jobs. Each is safe to rerun after an interruption."""

"""Batch maintenance jobs for the position store. Each is safe to interrupt and rerun."""

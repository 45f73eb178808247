"""Batch jobs that persist their results. Each is safe to interrupt at any point and rerun."""

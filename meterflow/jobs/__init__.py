"""Batch jobs that modify stored tables or files. Each is safe to rerun after a failure."""

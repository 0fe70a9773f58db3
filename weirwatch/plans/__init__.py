"""Batch jobs that read input directories and persist their outputs."""

"""Batch jobs that read from input paths and write to output paths. Each is idempotent and safe to rerun after a failure."""

"""Structured Streaming jobs and batch-by-batch (merge) maintenance of tables."""

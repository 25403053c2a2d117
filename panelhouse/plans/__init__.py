"""Batch jobs that connect sources to operators and maintain the stored tables."""

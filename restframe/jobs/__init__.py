"""Batch jobs that persist their results to tables and resume from where a previous run stopped."""

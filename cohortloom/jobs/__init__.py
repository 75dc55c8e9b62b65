"""Batch jobs that write their results to storage, invoked by the CLI."""

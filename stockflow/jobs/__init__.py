"""Batch jobs that load the source tables and refresh the summary table."""

"""Batch jobs that write tables and reports. All jobs are safe to rerun."""

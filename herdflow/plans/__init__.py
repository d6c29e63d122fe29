"""Batch jobs that connect operators and models to storage. Every job is safe to rerun."""

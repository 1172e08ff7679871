"""Batch jobs. Each reads stored tables, persists its results and is safe to rerun."""

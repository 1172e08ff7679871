"""Structured Streaming jobs.

Every job checkpoints under its warehouse and writes to an idempotent sink, so it can be stopped
and restarted at any time without data loss or duplicates. By default a job processes all available
data and stops; pass ``trigger={"processingTime": "1 minute"}`` to keep it running.
"""

"""Test helpers: small datasets, pure-Python reference implementations of the jobs, and SQL result comparison."""

"""Data sources and sinks: files, request bodies, named tables and the model registry."""

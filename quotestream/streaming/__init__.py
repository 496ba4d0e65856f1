"""Structured Streaming services: running averages, the live feed and poll ingest."""

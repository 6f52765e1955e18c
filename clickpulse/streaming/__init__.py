"""Structured Streaming jobs: the dashboard totals, their live variant and file ingest."""

"""Structured Streaming jobs that ingest files from drop folders."""

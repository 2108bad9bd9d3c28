"""Structured Streaming jobs that incrementally update materialized tables."""

"""Incremental table maintenance on Structured Streaming."""

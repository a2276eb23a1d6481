"""Readers for landed files and external tables, and schema normalization on ingest."""

"""Incremental ingest of export archive lines with Structured Streaming."""

"""Structured Streaming ingest of the till feed."""

"""Structured Streaming ingest of landed bars."""

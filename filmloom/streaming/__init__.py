"""Structured Streaming jobs over the catalog change feed."""

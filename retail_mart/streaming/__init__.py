"""Incremental loads with Structured Streaming: export files and order lines."""

"""Incremental updates of the batch models with Structured Streaming."""

"""Structured Streaming jobs whose results don't depend on order, batching or restarts."""

"""Structured Streaming jobs whose results are independent of batching, ordering and restarts."""

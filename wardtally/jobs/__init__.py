"""Batch job entry points with caller-supplied input and output locations."""

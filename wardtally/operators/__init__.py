"""Analyses and reusable DataFrame transformations."""

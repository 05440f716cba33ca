"""Reusable DataFrame operators: ordered series, event alignment, statistics and models."""

"""Structured Streaming versions of the monthly dose counts and the crosstab."""

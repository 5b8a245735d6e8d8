"""Structured Streaming versions of the running totals and the current-plan table."""

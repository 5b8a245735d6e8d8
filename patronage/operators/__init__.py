"""Reusable table steps: extreme rows per group with ties, next change in a history."""

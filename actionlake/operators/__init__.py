"""Operators of actionlake."""

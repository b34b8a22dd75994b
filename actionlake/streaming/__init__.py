"""Streaming of actionlake."""

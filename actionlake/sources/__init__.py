"""Sources of actionlake."""

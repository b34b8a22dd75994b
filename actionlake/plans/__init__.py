"""Plans of actionlake."""

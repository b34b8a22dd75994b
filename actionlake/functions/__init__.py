"""Functions of actionlake."""

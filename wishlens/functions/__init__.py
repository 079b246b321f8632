"""Column expressions for row-level attributes and metrics derived from group aggregates."""

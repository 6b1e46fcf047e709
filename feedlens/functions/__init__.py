"""Column expressions. Each takes and returns Columns, so it serves tables and streams."""

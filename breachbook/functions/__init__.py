"""Column expressions for field parsing, exact arithmetic and report formatting."""

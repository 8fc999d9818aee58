"""Column expressions for timestamps, measurements and JSON."""

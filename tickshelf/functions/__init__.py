"""Column expressions for timestamps, periods, numeric checks, formatting and random values."""

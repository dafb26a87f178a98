"""Column expressions: health bands, rounding, time handling, linear scores."""

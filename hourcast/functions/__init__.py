"""Column expressions: time arithmetic, rounding, the Box-Cox transform and model names."""

"""Column expressions for numbers, channels, error metrics and vectorized UDFs."""

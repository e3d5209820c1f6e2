"""Column expressions for numbers, strings, timestamps and strict JSON."""

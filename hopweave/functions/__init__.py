"""Column expressions on vectors, and conversions between Arrow columns and NumPy matrices."""

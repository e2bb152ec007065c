"""Predefined jobs over a directory of standard tables. Each takes ``(spark, data_dir)``."""

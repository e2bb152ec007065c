"""I/O for CSV exports, Parquet tables, model weights and shared storage."""

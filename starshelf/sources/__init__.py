"""I/O for Parquet tables, CSV exports, job outputs and shared scratch space."""

"""I/O for CSV files, Parquet tables, the output folder and shared scratch space."""

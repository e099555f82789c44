"""I/O for raw Parquet tables, landed CSV files, warehouse tables and scratch storage."""

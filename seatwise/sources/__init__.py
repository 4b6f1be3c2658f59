"""Readers and writers: parquet tables, result pages, CSV files and workbooks."""

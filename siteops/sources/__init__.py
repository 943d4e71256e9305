"""Readers for Parquet directories, CSV files, operational databases and the weather API."""

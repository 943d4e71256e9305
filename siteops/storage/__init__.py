"""Parquet tables in a warehouse directory, on any file system that Spark can write to."""

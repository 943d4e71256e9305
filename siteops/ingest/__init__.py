"""Ingestion jobs that validate source data and append it to versioned staging tables."""

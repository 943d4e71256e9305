"""Data quality checks on the published tables, and audits of loads and change history."""

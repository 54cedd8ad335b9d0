"""Data quality checks and audits for loaded tables and landed files."""

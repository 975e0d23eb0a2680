"""Data quality checks, and audits of raw feeds and stored tables."""

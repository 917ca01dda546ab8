"""Data quality checks and audits for the feeds and the warehouse."""

"""Data quality tests, the quality gate, and audits of fetches and stored tables."""

"""Data quality profiles and audits of the stored tables."""

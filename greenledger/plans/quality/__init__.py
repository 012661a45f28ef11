"""Data quality profiles across multiple raw tables."""

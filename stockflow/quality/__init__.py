"""Data quality checks for source issues that drop, double-count or distort reported output."""

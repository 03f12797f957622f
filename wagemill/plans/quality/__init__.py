"""Data quality checks, and reports on the impact of cleaning and load rules."""

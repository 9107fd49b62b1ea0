"""Data quality checks for the fact tables and feeds."""

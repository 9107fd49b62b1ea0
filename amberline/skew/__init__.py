"""Skew-resistant joins and running totals, for data in which one key holds a large share of the rows."""

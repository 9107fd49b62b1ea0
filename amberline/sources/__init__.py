"""Reading input tables and CSV files, and publishing results."""

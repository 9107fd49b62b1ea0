"""Risk overviews, trends, drill-downs and score attribution."""

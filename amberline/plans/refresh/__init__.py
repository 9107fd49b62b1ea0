"""Full and incremental refresh of the published reports."""

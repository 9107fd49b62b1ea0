"""CSV ingestion and export."""

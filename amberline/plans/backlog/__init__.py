"""Open items, exceptions and closure times."""

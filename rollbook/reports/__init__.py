"""Read-only reports over raw, curated and operational tables."""

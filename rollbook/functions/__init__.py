"""Builders for scalar SQL expression strings: strict conversions, JSON field extraction and email extraction."""

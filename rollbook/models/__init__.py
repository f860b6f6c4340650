"""Statistical models fitted on the warehouse's data."""

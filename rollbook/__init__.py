"""An incremental Spark warehouse for learning-platform exports: ingestion, identity resolution, star schema, monitoring."""

"""Data sources and sinks: JSONL exports, warehouse tables, Parquet extracts and JDBC."""

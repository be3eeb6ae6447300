"""Data sources and sinks: JSONL files, Parquet tables and the warehouse directory."""

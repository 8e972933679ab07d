"""Data sources and sinks: message logs, Parquet folders and relational databases."""

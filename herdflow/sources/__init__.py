"""Data sources and sinks: topics, NDJSON files and Parquet tables."""

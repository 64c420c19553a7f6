"""Data sources and sinks: CSV exports, Parquet tables, literal rows and stored results."""

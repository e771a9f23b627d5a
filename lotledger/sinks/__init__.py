"""Data sinks: the Parquet warehouse, CSV exports, an SQL database, and scratch storage for intermediate results."""

"""Data sources: Parquet tables, directories of CSV and XLSX files, stored web pages and SQL databases."""

"""Load, validate, correct and report on property-market spreadsheets with Apache Spark."""

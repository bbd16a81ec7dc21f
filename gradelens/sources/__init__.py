"""Readers and writers for tables, CSV files and reports on any Spark-supported file system."""

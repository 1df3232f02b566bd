"""Batch data quality checks for the key and column constraints a database enforces per row."""

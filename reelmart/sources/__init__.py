"""Readers and writers for table folders, extracts, CSV, databases and versioned tables."""

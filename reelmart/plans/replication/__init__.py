"""Replication of the operational tables to persisted tables, extracts and samples."""

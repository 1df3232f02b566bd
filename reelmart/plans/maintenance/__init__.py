"""Bulk inserts, updates, ID changes and deletes that enforce the source schema's constraints."""

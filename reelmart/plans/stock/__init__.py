"""Inventory availability and rental returns."""

"""Parsing, validation and reconciliation of raw extract deliveries."""

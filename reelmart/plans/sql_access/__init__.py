"""The reports and business functions, by name, for people who work in SQL."""

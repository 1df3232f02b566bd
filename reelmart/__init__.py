"""Reelmart: a dimensional warehouse for a film-rental chain, built as PySpark jobs."""

"""Simple listings and aggregates built from the transformations shared by the larger jobs."""

"""Films and actors: catalogue listings, full-text search and the co-star graph."""

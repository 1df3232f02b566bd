"""Models trained on the rental history."""

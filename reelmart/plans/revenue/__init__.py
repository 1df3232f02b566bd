"""Revenue by category, store, film, actor, employee and time."""

"""Customer directories and behavioural analytics."""

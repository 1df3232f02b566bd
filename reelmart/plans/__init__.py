"""The batch work of the rental business, one package for each area.

In every package, the plan modules turn source tables into DataFrames, and `jobs` holds the entry
points that take a session and a data folder. A `.sql` file beside them states in plain SQL what
the job of the same name returns.
"""

"""Helpers for pending change requests.

A request has a `change_id`, a `kind`, a `changed_at` and the key of its target row. It sets the
columns listed in `set_columns`, even to null; its other values are ignored. Rows that share a
`change_id` are duplicate deliveries of the same request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, when

from reelmart.schema import Table

REQUEST_ORDER = ["changed_at", "change_id"]


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(col("kind") == kind)


def sets_column(column: str) -> Column:
    """Check whether a request sets `column`. Never null, even if `set_columns` contains a null."""
    return array_contains("set_columns", column).eqNullSafe(True)


def new_value(column: str) -> Column:
    """Return the value a request assigns to `column`, or null if it does not set that column."""
    return when(sets_column(column), col(column))


def settable_columns(table: Table) -> list[str]:
    """Return all columns except the primary key and `last_update`, which are set automatically."""
    return [
        name
        for name in table.columns
        if name not in (*table.primary_key, "last_update")
    ]

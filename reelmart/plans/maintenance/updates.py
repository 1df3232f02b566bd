"""Column-level updates with last-write-wins semantics.

Applying requests in order is equivalent to taking each column's value from the latest request that
set it. This is a plain aggregation, so it needs no sort, tolerates duplicate requests, and works
for both streaming and batch input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from reelmart.plans.maintenance.requests import (
    REQUEST_ORDER,
    sets_column,
    settable_columns,
)
from reelmart.schema import Table


def refused_updates(updates: DataFrame, table: Table) -> DataFrame:
    """Return the distinct requests that set a required column to null, with their `reason`."""
    return (
        updates.withColumn("reason", _rejection_reason(table))
        .filter(isnotnull("reason"))
        .distinct()
    )


def compute_net_changes(updates: DataFrame, table: Table) -> DataFrame:
    """Return the latest valid update per key and column, and each key's `last_changed` time."""
    latest_updates = [
        F.max(when(sets_column(name), struct(*REQUEST_ORDER, name))).alias(
            f"new_{name}"
        )
        for name in settable_columns(table)
    ]
    return (
        updates.dropna(subset=table.primary_key)
        .filter(_rejection_reason(table).isNull())
        .groupBy(*table.primary_key)
        .agg(F.max("changed_at").alias("last_changed"), *latest_updates)
    )


def apply_changes(
    df: DataFrame, changes: DataFrame, table: Table, stamp: Column
) -> DataFrame:
    """Apply `compute_net_changes` output, setting `last_update` to `stamp` on all matched rows."""
    assignments = {
        name: nvl2(f"new_{name}", f"new_{name}.{name}", name)
        for name in settable_columns(table)
    }
    assignments["last_update"] = nvl2("last_changed", stamp, "last_update")
    joined = df.join(changes, list(table.primary_key), "left")
    return joined.select(
        *[assignments.get(name, col(name)).alias(name) for name in table.columns]
    )


def _rejection_reason(table: Table) -> Column:
    null_checks = [
        when(sets_column(name) & isnull(name), f"{name} is required")
        for name in settable_columns(table)
        if name in table.required
    ]
    return coalesce(*null_checks, lit(None).cast("string"))

"""Customer home store and address history as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from reelmart.operators.ordered import Groups, max_before, sum_before
from reelmart.operators.rows import make_struct, union_all
from reelmart.plans.maintenance.requests import new_value, filter_by_kind
from reelmart.sources.tables import Tables

TRACKED_COLUMNS = ("store_id", "address_id")

_OPENING, _EDIT, _CLOSING = 0, 1, 2
_ORDER_COLUMNS = ["phase", "changed_at"]


def customer_history(tables: Tables) -> DataFrame:
    """Return one row per customer version, with its `valid_from` and `valid_to` timestamps.

    A customer's timeline has an opening event with the account's values, one event per timestamp
    with updates, and a closing event. Each event that changes a value ends a version, as does the
    closing event. The version's attributes are derived entirely from the preceding events.
    """
    changes = _get_tracked_changes(tables["change_request"])
    boundary_phases = explode(array(lit(_OPENING), lit(_CLOSING))).alias("phase")
    timeline = union_all(
        [
            tables["customer"].select("customer_id", *TRACKED_COLUMNS, boundary_phases),
            changes,
        ]
    )
    customer_groups = Groups.measure(
        filter_by_kind(tables["change_request"], "update"), "customer_id"
    )

    last_non_null = {
        f"old_{name}": max_before(when(isnotnull(name), struct(*_ORDER_COLUMNS, name)))
        for name in TRACKED_COLUMNS
    }
    has_account = max_before(col("phase") == _OPENING)
    timeline = customer_groups.scan(
        timeline, _ORDER_COLUMNS, has_account=has_account, **last_non_null
    )
    old_values = {name: col(f"old_{name}.{name}") for name in TRACKED_COLUMNS}
    new_values = {name: coalesce(name, old_values[name]) for name in TRACKED_COLUMNS}
    is_closing = col("phase") == _CLOSING
    version_ends = timeline.filter(
        col("has_account")
        & (is_closing | (make_struct(**old_values) != make_struct(**new_values)))
    )

    versions = customer_groups.scan(
        version_ends.withColumns(old_values).select(
            "customer_id", *_ORDER_COLUMNS, *TRACKED_COLUMNS
        ),
        _ORDER_COLUMNS,
        earlier=sum_before(lit(1)),
        valid_from=max_before(col("changed_at")),
    )
    return versions.select(
        "customer_id",
        (col("earlier") + 1).cast("int").alias("version"),
        *TRACKED_COLUMNS,
        "valid_from",
        col("changed_at").alias("valid_to"),
        is_closing.alias("is_current"),
    )


def _get_tracked_changes(requests: DataFrame) -> DataFrame:
    """Return each tracked column's last non-null value per customer and timestamp, or null."""
    new_values = {name: new_value(name) for name in TRACKED_COLUMNS}
    updates = filter_by_kind(requests, "update").withColumns(new_values)
    latest_values = [
        max_by(name, when(isnotnull(name), col("change_id")))
        for name in TRACKED_COLUMNS
    ]
    return (
        updates.filter(
            isnotnull("customer_id") & coalesce(*TRACKED_COLUMNS).isNotNull()
        )
        .groupBy("customer_id", "changed_at")
        .agg(
            *[value.alias(name) for name, value in zip(TRACKED_COLUMNS, latest_values)]
        )
        .withColumn("phase", lit(_EDIT))
    )

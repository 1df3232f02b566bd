"""Primary key updates and deletes that enforce referential integrity."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    nvl2,
    when,
)

from reelmart.operators.joins import join_skewed
from reelmart.operators.rows import union_all
from reelmart.operators.versions import get_latest_records
from reelmart.plans.maintenance.requests import REQUEST_ORDER
from reelmart.schema import FOREIGN_KEYS
from reelmart.sources.tables import Tables


def validate_id_changes(tables: Tables, parent: str, requests: DataFrame) -> DataFrame:
    """Return the latest request for each existing `parent` row, with a `reason` if rejected.

    Each request has an `old_id` and a `new_id`. The new ID must be unused and not requested for
    another row, and the old ID must not be referenced by a non-cascading foreign key.
    """
    existing_ids = tables[parent].select(f"{parent}_id")
    latest = get_latest_records(
        requests.dropna(subset=["old_id", "new_id"]), ["old_id"], REQUEST_ORDER
    )
    latest = latest.join(existing_ids.toDF("old_id"), "old_id", "left_semi")
    id_usage = union_all(
        [latest.select("new_id", "old_id"), existing_ids.toDF("new_id")]
    )
    id_usage = id_usage.groupBy("new_id").agg(
        when(bool_or(isnull("old_id")), "new id is taken")
        .when(count("*") > 1, "new id is wanted twice")
        .alias("reason")
    )
    validated = join_skewed(latest, id_usage, ["new_id"])
    for fk in FOREIGN_KEYS:
        if fk.parent == parent and not fk.cascades:
            referenced = (
                tables[fk.child].select(col(fk.column).alias("old_id")).distinct()
            )
            referenced = referenced.withColumn(
                "held", lit(f"{fk.child} still points to the old id")
            )
            validated = validated.join(referenced, "old_id", "left")
            validated = validated.withColumn("reason", coalesce("reason", "held")).drop(
                "held"
            )
    return validated.select("change_id", "old_id", "new_id", "reason")


def refused_id_changes(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Return rejected and superseded requests, deduplicated and with their `reason`."""
    latest = validated.select("old_id", col("change_id").alias("last_id"), "reason")
    reason = (
        when(isnull("new_id"), "no new id")
        .when(isnull("last_id"), "old id is unknown")
        .when(col("change_id") != col("last_id"), "a later request replaces it")
        .otherwise(col("reason"))
    )
    deduped = requests.select("change_id", "old_id", "new_id").distinct()
    with_reason = deduped.join(latest, "old_id", "left").select(
        *deduped.columns, reason.alias("reason")
    )
    return with_reason.filter(isnotnull("reason"))


def cascade_ids(
    tables: Tables, parent: str, changes: DataFrame, clock: datetime
) -> dict[str, DataFrame]:
    """Apply all (`old_id`, `new_id`) changes at once to `parent` and its cascading child tables.

    The original values of each affected ID column are kept in `old_<column>`, and changed rows
    have `last_update` set to `clock`.
    """
    targets = [(parent, f"{parent}_id")] + [
        (fk.child, fk.column)
        for fk in FOREIGN_KEYS
        if fk.parent == parent and fk.cascades
    ]
    updated_tables = {}
    for name, column in targets:
        id_mapping = changes.select(col("old_id").alias(column), "new_id")
        assignments = {
            f"old_{column}": col(column),
            column: coalesce("new_id", column),
            "last_update": nvl2("new_id", lit(clock), "last_update"),
        }
        df = updated_tables.get(name, tables[name])
        updated_tables[name] = (
            df.join(id_mapping, column, "left").withColumns(assignments).drop("new_id")
        )
    return updated_tables


def validate_deletes(tables: Tables, parent: str, requests: DataFrame) -> DataFrame:
    """Return each requested ID's `outcome` and its count of referencing rows per child table.

    Child rows are aggregated by ID before the join, so a hot key shuffles only one row per task.
    """
    id_column = f"{parent}_id"
    fk_columns_by_child: dict[str, list[str]] = {}
    for fk in FOREIGN_KEYS:
        if fk.parent == parent:
            fk_columns_by_child.setdefault(fk.child, []).append(fk.column)

    existing_ids = tables[parent].select(id_column, lit(True).alias("found"))
    validated = (
        requests.select(id_column)
        .dropna()
        .distinct()
        .join(existing_ids, id_column, "left")
    )
    for child, columns in fk_columns_by_child.items():
        ids = tables[child].select(
            explode(array_distinct(array(*columns))).alias(id_column)
        )
        reference_counts = ids.groupBy(id_column).agg(count("*").alias(child))
        validated = validated.join(reference_counts, id_column, "left").fillna(
            {child: 0}
        )
    outcome = (
        when(isnull("found"), "not_found")
        .when(sum(map(col, fk_columns_by_child), lit(0)) > 0, "blocked")
        .otherwise("deleted")
    )
    return validated.select(id_column, outcome.alias("outcome"), *fk_columns_by_child)

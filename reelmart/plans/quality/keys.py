"""Unique key and foreign key checks for all source tables.

Key values for all rules are unioned and counted in one shuffle, where partial aggregation reduces
a hot key to one row per task before any join. Valid values are then collapsed into one row per
rule, so the violations and the totals both come from one small results table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, lit, when
from pyspark.sql.types import TimestampType

from reelmart.functions.dates import utc_text
from reelmart.operators.rows import (
    numbered_rows,
    explode_records,
    make_struct,
    union_all,
)
from reelmart.schema import FOREIGN_KEYS, SOURCE_TABLES, Table
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables

UNIQUE_KEYS = [
    (table, key) for table in SOURCE_TABLES.values() for key in table.unique_keys
]

# Every key in the schema is at most one timestamp followed by at most two ids.
_KEY_COLUMNS = ["instant", "id_1", "id_2"]

_CHILD_TABLES = list(dict.fromkeys(fk.child for fk in FOREIGN_KEYS))
_PARENT_TABLES = list(dict.fromkeys(fk.parent for fk in FOREIGN_KEYS))
_PARENT_JOIN_KEYS = ["parent", "parent_id"]


def check_unique_keys(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return a summary per unique constraint, and one row per duplicate key."""
    keys = union_all(
        tables[table.name]
        .select(_normalize_key_columns(table, key))
        .dropna()
        .withColumn("rule", lit(rule_id))
        for rule_id, (table, key) in enumerate(UNIQUE_KEYS)
    )
    key_counts = keys.groupBy("rule", *_KEY_COLUMNS).agg(count("*").alias("row_count"))
    results = _aggregate_violations(
        key_counts, when(col("row_count") > 1, _format_key())
    )

    labels = [
        {"table_name": t.name, "key_columns": ",".join(key)} for t, key in UNIQUE_KEYS
    ]
    rules = numbered_rows(keys.sparkSession, labels, "rule")
    summary = _summarize_rules(
        rules,
        results,
        repeated_keys=_count_violations(),
        rows_involved=_count_violating_rows(),
    )
    duplicates = rules.join(results.dropna(), "rule").withColumnRenamed("fault", "key")
    return summary, duplicates.drop("rule")


def check_foreign_keys(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return a summary per foreign key, and the key of each row referencing a missing parent."""
    references = union_all(
        _explode_foreign_keys(tables[name], SOURCE_TABLES[name])
        for name in _CHILD_TABLES
    )
    parent_keys = union_all(
        tables[name].select(lit(table_id), f"{name}_id").toDF(*_PARENT_JOIN_KEYS)
        for table_id, name in enumerate(_PARENT_TABLES)
    )
    key_counts = (
        references.groupBy("rule", *_PARENT_JOIN_KEYS)
        .agg(count("*").alias("row_count"))
        .join(
            parent_keys.distinct().withColumn("found", lit(True)),
            _PARENT_JOIN_KEYS,
            "left",
        )
    )
    results = _aggregate_violations(key_counts, when(isnull("found"), col("parent_id")))

    labels = [
        {"child_table": fk.child, "child_column": fk.column, "parent_table": fk.parent}
        for fk in FOREIGN_KEYS
    ]
    rules = numbered_rows(references.sparkSession, labels, "rule")
    summary = _summarize_rules(
        rules,
        results,
        orphan_rows=_count_violating_rows(),
        orphan_keys=_count_violations(),
    )
    missing_parents = results.select("rule", col("fault").alias("parent_id"))
    orphans = references.join(missing_parents, ["rule", "parent_id"], "left_semi")
    orphans = orphans.select("rule", _format_key().alias("child_key"), "parent_id")
    return summary, rules.join(orphans, "rule").drop("rule")


def _normalize_key_columns(table: Table, key: Sequence[str]) -> list[Column]:
    timestamp_columns = [
        name for name in key if table.schema[name].dataType == TimestampType()
    ]
    id_columns = [name for name in key if name not in timestamp_columns]
    return [col(name).alias("instant") for name in timestamp_columns] + [
        col(name).alias(f"id_{position}")
        for position, name in enumerate(id_columns, start=1)
    ]


def _format_key() -> Column:
    return concat_ws(",", utc_text("instant"), "id_1", "id_2")


def _explode_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per non-null foreign key reference, with the child row's primary key."""
    fk_structs = [
        make_struct(
            rule=rule_id,
            parent=_PARENT_TABLES.index(fk.parent),
            parent_id=col(fk.column),
        )
        for rule_id, fk in enumerate(FOREIGN_KEYS)
        if fk.child == table.name
    ]
    references = df.select(
        *_normalize_key_columns(table, table.primary_key), explode_records(*fk_structs)
    )
    return references.filter(isnotnull("parent_id"))


def _aggregate_violations(key_counts: DataFrame, violating_key: Column) -> DataFrame:
    """Sum row counts per rule and violating key, grouping valid keys under a null `fault`."""
    grouped = key_counts.groupBy("rule", violating_key.alias("fault"))
    return materialize(grouped.agg(F.sum("row_count").alias("row_count")))


def _summarize_rules(
    rules: DataFrame, results: DataFrame, **metrics: Column
) -> DataFrame:
    """Return `rows_checked` and the given metrics per rule, including rules with no rows."""
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    totals = results.groupBy("rule").agg(
        F.sum("row_count").alias("rows_checked"), *agg_exprs
    )
    return rules.join(totals, "rule", "left").drop("rule").fillna(0)


def _count_violations() -> Column:
    return count("fault")


def _count_violating_rows() -> Column:
    return F.sum(when(isnotnull("fault"), col("row_count")))

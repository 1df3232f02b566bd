"""Shared operator helpers for keying documents and materializing intermediate results.

A documents DataFrame has `doc_id` and `text` columns. Operators compute results on narrow rows keyed
by `row_key`, and join them back to the text once, at the end. All other columns are packed into one
struct, so their names cannot collide with an operator's own columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when, xxhash64

from reelmart.operators.ordered import Groups, RunningAggregate
from reelmart.sources.folders import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a non-null join key from `doc_id` and a text hash, to distinguish texts sharing an ID.

    The struct's fields are nullable to match a materialized key's schema, so joins need no cast.
    """
    text_hash = when(isnotnull("text"), xxhash64("text")).alias("text_hash")
    return struct("doc_id", text_hash).alias("row_key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Convert each document to a `row_key` and a `row` struct containing all its columns."""
    return documents.select(row_key(), struct("*").alias("row"))


def restore_documents(keyed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the output of `to_keyed_rows` into documents, replacing the `text` column."""
    return keyed_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and clean up its upstream shuffle files.

    Shuffle files can be larger than the corpus and would otherwise remain until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_global_running_aggregates(
    materialized_df: DataFrame,
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add the named running aggregates over all preceding rows to a materialized DataFrame."""
    global_group = Groups.of_size("everything", [0], materialized_df.count())
    aggregated_df = global_group.scan(
        materialized_df.withColumn(global_group.key, lit(0)), order_by, **aggregates
    )
    return aggregated_df.drop(global_group.key)


def resolve_labels(labels: DataFrame, *names: str) -> DataFrame:
    """Reduce the named boolean labels to one row per `doc_id`. Nulls are ignored; false overrides true."""
    labels_with_id = labels.filter(col("doc_id").isNotNull())
    return labels_with_id.groupBy("doc_id").agg(
        *[F.min(name).alias(name) for name in names]
    )

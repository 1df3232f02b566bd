"""Helpers for building, reshaping and combining DataFrames."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, safe for names with dots, spaces or hyphens."""
    return col("`" + name.replace("`", "``") + "`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def make_struct(**values: object) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in values.items()])


def explode_records(*records: Column) -> Column:
    """Return a Spark generator that expands each input row into one row per struct."""
    return inline(array(*records))


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame from one or more literal rows, in the JVM so Spark knows it is small."""
    return spark.range(1, numPartitions=1).select(
        explode_records(*[make_struct(**row) for row in rows])
    )


def numbered_rows(
    spark: SparkSession, rows: Iterable[Mapping], index_col: str
) -> DataFrame:
    """Build `literal_rows` with a 0-based index, for use as a lookup table keyed by that index."""
    return literal_rows(
        spark, [{index_col: index, **row} for index, row in enumerate(rows)]
    )


def with_placeholder(rows: DataFrame, **values: object) -> DataFrame:
    """Append one literal row, such as the unknown member of a dimension."""
    return union_all([rows, literal_rows(rows.sparkSession, [values])])


def replicate_rows(
    rows: DataFrame, num_copies: Column, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row `num_copies` times with a 1-based index, spreading chunks across tasks."""
    chunk_starts = explode(sequence(lit(1), num_copies, lit(chunk)))
    chunks = rows.filter(num_copies > 0).withColumn("chunk_start", chunk_starts)
    indices = sequence("chunk_start", least(col("chunk_start") + chunk - 1, num_copies))
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.select(*rows.columns, explode(indices).alias(index_col))


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and prevent predicate pushdown from recomputing them.

    Spark pushes a filter below a projection by inlining the projection's expressions at every
    reference. It cannot push the filter below a generator, so a single-row generator is used.
    """
    return rows.select("*", explode_records(make_struct(**columns)))


def erase_partitioning(rows: DataFrame) -> DataFrame:
    """Pass rows through a generator to hide their partitioning and ordering from the planner."""
    return rows.select(explode_records(struct("*")))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def slice_rows(rows: DataFrame, key: str, limit: int, skip: int = 0) -> DataFrame:
    """Return `limit` rows from offset `skip`, ordered by a unique key. Both should be small."""
    return rows.orderBy(key).offset(skip).limit(limit)


def skip_rows(rows: DataFrame, key: str, skip: int) -> DataFrame:
    """Drop the first `skip` rows by a unique key, avoiding the single-task stage of `offset`."""
    return rows.join(slice_rows(rows.select(key), key, skip), key, "left_anti").select(
        *rows.columns
    )


def control_totals(rows: DataFrame) -> list[Column]:
    """Return aggregates to reconcile table copies: `row_count` and the first column's `id_sum`."""
    id_sum = zeroifnull(F.sum(quoted_col(rows.columns[0]).try_cast("decimal(28,0)")))
    return [count("*").alias("row_count"), id_sum.alias("id_sum")]

"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank, row_number


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], with_ties: bool = False
) -> DataFrame:
    """Return the latest record for each key, sorting by `order_by` descending with nulls last.

    With `with_ties`, return all records tied for latest. Spark also applies the top-1 limit before
    the shuffle, so a key with many versions shuffles only its top-ranked rows from each task.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order_by])
    ranked = df.withColumn("age", (rank() if with_ties else row_number()).over(window))
    return ranked.filter(col("age") == 1).drop("age")

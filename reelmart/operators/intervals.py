"""Gap-based merging of time intervals (sessionization)."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from reelmart.functions.dates import to_micros, micros_between, time_bucket


def merge_spans(
    spans: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    weight_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's time spans that are at most `max_gap` apart, summing `weight_col`.

    Spans that start in the same `max_gap`-wide time bucket always merge, so they are pre-aggregated
    before the shuffle. Even a hot key therefore sends at most one row per bucket to the window.
    """
    aggregations = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(weight_col).alias(weight_col),
    ]
    buckets = spans.groupBy(key_col, time_bucket(start_col, max_gap)).agg(*aggregations)
    window = Window.partitionBy(key_col).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "after_pause", micros_between(prev_max_end, start_col) > to_micros(max_gap)
        )
        .withColumn("pauses", count_if("after_pause").over(window))
        .groupBy(key_col, "pauses")
        .agg(*aggregations)
        .drop("pauses")
    )

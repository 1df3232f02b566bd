"""Skew-aware running aggregates and row numbering.

A window sorts an entire group in one task, which fails for a hot key such as the walk-in account,
or for a global ordering. This module measures group sizes first. Unskewed groups use a plain
window. Skewed groups are range-partitioned by their sort order, and each range is scanned
independently and combined with the aggregate of the preceding ranges. Both paths give the same
result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from reelmart.sources.folders import materialize

# A group is skewed if its row count exceeds both this and the average per shuffle partition.
CROWDED_ROWS = 2_000

# Any group outside the 1,000 largest holds less than 0.1% of all rows.
MAX_SKEWED_GROUPS = 1_000

_RANGE_COLUMN = "order_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, initial: Column | None = None) -> Column:
        """Aggregate over `window` and merge in `initial`, the partial result of earlier rows."""
        return self.combine(self.aggregate(self.value).over(window), lit(initial))


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of `value` over a group's preceding rows (0 for the first row)."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of `value` over a group's preceding rows (null for the first row)."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Groups:
    """A grouping by the non-null column `key`, with its skewed key values listed in `crowded`."""

    key: str
    crowded: Sequence[object] = ()

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> "Groups":
        """Detect skewed groups, at the cost of a count aggregation over the key column."""
        sizes = df.groupBy(key).count().dropna().filter(col("count") > CROWDED_ROWS)
        largest = sizes.orderBy(desc("count")).limit(MAX_SKEWED_GROUPS)
        candidates = dict(largest.collect())
        rows_per_partition = (
            df.count() / _num_shuffle_partitions(df) if candidates else 0
        )
        return cls(
            key,
            [value for value, size in candidates.items() if size > rows_per_partition],
        )

    @classmethod
    def of_size(cls, key: str, values: Sequence[object], max_rows: int) -> "Groups":
        """Create a grouping for a few key values known to have at most `max_rows` rows each."""
        return cls(key, values if max_rows > CROWDED_ROWS else ())

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows of unskewed groups and the rows of skewed groups."""
        is_skewed = col(self.key).isin(list(self.crowded))
        return df.filter(~is_skewed), df.filter(is_skewed)

    def scan(
        self, df: DataFrame, order_by: Sequence[Column | str], **aggs: RunningAggregate
    ) -> DataFrame:
        """Add a column for each named aggregate, computed over the preceding rows in the group."""
        if not self.crowded:
            return self._scan_whole(df, order_by, aggs)
        unskewed, skewed = self.split(df)
        unskewed_result = self._scan_whole(unskewed, order_by, aggs)
        return unskewed_result.unionByName(self._scan_in_ranges(skewed, order_by, aggs))

    def number(
        self, df: DataFrame, order_by: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Add a 1-based row number within each group, as a bigint."""
        numbered = self.scan(df, order_by, **{name: sum_before(lit(1))})
        return numbered.withColumn(name, col(name) + 1)

    def _scan_whole(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = _preceding_rows_window([self.key], order_by)
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})

    def _scan_in_ranges(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize to keep them consistent across both uses.
        ranges = materialize(
            df.repartitionByRange(self.key, *order_by).withColumn(
                _RANGE_COLUMN, spark_partition_id()
            )
        )
        keys = [self.key, _RANGE_COLUMN]
        range_totals = ranges.groupBy(keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
        )
        preceding_ranges = _preceding_rows_window([self.key], [_RANGE_COLUMN])
        offsets = range_totals.withColumns(
            {
                name: agg.aggregate(col(name)).over(preceding_ranges)
                for name, agg in aggs.items()
            }
        )
        # Safe to broadcast: a boundary splits at most one group, so rows <= groups + ranges.
        joined = ranges.join(broadcast(offsets), keys).repartitionById(
            _num_shuffle_partitions(df), _RANGE_COLUMN
        )
        window = _preceding_rows_window(keys, order_by)
        running_cols = {name: agg.over(window, col(name)) for name, agg in aggs.items()}
        return joined.withColumns(running_cols).drop(_RANGE_COLUMN)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

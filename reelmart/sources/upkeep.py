"""Partitioning and compaction policy for tables that receive upserts.

Existing data is never rewritten for a comparatively small number of new rows. The amortized cost
of a batch is therefore its size times a logarithmic factor, however large the table is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    greatest,
    length,
    lit,
)

# A key range covers the ids that share their ten leading bits, with a minimum width of 2**16. This
# caps the number of ranges at a few tens of thousands, whether the ids are dense or sparse.
NARROWEST_RANGE_BITS = 16
_LEADING_BITS = 10

# A partition is compacted once its ratio of upserted rows to base rows reaches this threshold.
COMPACTION_RATIO = 0.25


def key_range_partition(key: str) -> Column:
    """Return a partition expression for an id column: its range's lower bound, as a string."""
    magnitude = greatest(key, bitwise_not(key))
    range_bits = greatest(
        length(F.bin(magnitude)) - _LEADING_BITS, lit(NARROWEST_RANGE_BITS)
    )
    range_start = call_function(
        "shiftleft", call_function("shiftright", col(key), range_bits), range_bits
    )
    return coalesce(range_start.cast("string"), lit("none"))


def repartition_for_write(df: DataFrame, part: Column | None) -> DataFrame:
    """Rebalance by partition value so that tasks don't each write a small file per partition."""
    if part is None:
        return df
    return (
        df.withColumn("own_part", part).hint("rebalance", "own_part").drop("own_part")
    )


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first upsert directory no larger than all newer ones combined.

    `sizes` is ordered from oldest to newest. If none qualifies, the last two are compacted.
    """
    candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
    return next(candidates, max(len(sizes) - 2, 0))


def count_rows_by_partition(df: DataFrame, part: Column) -> dict[str, int]:
    return dict(df.groupBy(part).count().collect())

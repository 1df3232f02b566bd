"""Incoming batches of rows to be joined with much larger stored tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, lit, struct

from reelmart.operators.joins import broadcast_if_small, can_broadcast, make_key_filter
from reelmart.operators.rows import cached

# Ids that increase over time, so a range of them spans few row groups of a stored table.
SERIAL_IDS = ("rental_id", "payment_id", "line_id")


@dataclass(frozen=True)
class Batch:
    """A cached DataFrame with its row count, affected months and id ranges.

    The row count decides between broadcast and shuffle joins. Months and id ranges prune scans.
    """

    rows: DataFrame
    size: int
    months: list[str]
    id_ranges: Mapping[str, tuple[int | None, int | None]]

    @property
    def is_small(self) -> bool:
        return can_broadcast(self.rows.sparkSession, self.size)

    def small(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint if the batch is small. `rows` must not exceed the batch's size."""
        return broadcast_if_small(rows, self.size)

    def in_range(self, key: str) -> Column:
        """Return a predicate covering the batch's values of `key`, for Parquet data skipping."""
        return (
            col(key).between(*self.id_ranges[key])
            if key in self.id_ranges
            else lit(True)
        )

    def only(
        self, key: str, *extra_keys: str, exact: bool = True
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that filters a table to the key values present in the batch.

        If `exact` is false, the table is never shuffled but a few false positives may remain.
        """
        key_filter = make_key_filter(
            self.rows.select(key, *extra_keys), self.size, exact
        )
        return lambda table: key_filter(table.filter(self.in_range(key)))


@contextmanager
def measured(rows: DataFrame, month: Column | None = None) -> Iterator[Batch]:
    """Cache `rows` for the `with` block and compute their batch statistics in one pass."""
    id_cols = [name for name in SERIAL_IDS if name in rows.columns]
    distinct_months = array() if month is None else collect_set(month)
    bounds = [struct(F.min(name), F.max(name)) for name in id_cols]
    with cached(rows):
        size, months, *ranges = rows.select(
            count("*"), distinct_months, *bounds
        ).first()
        yield Batch(rows, size, sorted(months), dict(zip(id_cols, map(tuple, ranges))))

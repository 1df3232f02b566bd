"""Lookups and joins that stay efficient for small batches and skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from reelmart.operators.rows import erase_partitioning

# Estimated broadcast size of a row with a few key columns.
BYTES_PER_NARROW_ROW = 32

# The Bloom filter consists of numbered blocks of 64-bit words, and a key sets a few bits of one
# word. The false positive rate is about 2%, and rises once the filter reaches its 16 MiB cap.
FILTER_BLOCK = "filter_block"
KEYS_PER_BLOCK = 24
MAX_FILTER_BLOCKS = 2**19
_WORDS_PER_BLOCK = 4
_BITS_PER_KEY = 4


def lookup_attributes(rows: DataFrame, key: str, attributes: DataFrame) -> DataFrame:
    """Left join `attributes` and drop the join key. Unmatched rows get null attributes."""
    return rows.join(attributes, key, "left").drop(key)


def can_broadcast(
    spark: SparkSession, rows: int, row_bytes: int = BYTES_PER_NARROW_ROW
) -> bool:
    """Whether so many rows stay within `spark.sql.autoBroadcastJoinThreshold`."""
    return rows * row_bytes <= spark._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(
    rows: DataFrame, max_rows: int, row_bytes: int = BYTES_PER_NARROW_ROW
) -> DataFrame:
    """Add a broadcast hint if `max_rows` rows of `row_bytes` each fit the broadcast threshold.

    Intended for join results, whose size Spark overestimates. Without the hint, it would shuffle
    the other side before learning the actual size.
    """
    return (
        broadcast(rows)
        if can_broadcast(rows.sparkSession, max_rows, row_bytes)
        else rows
    )


def join_bloom_filter(
    rows: DataFrame, keys: DataFrame, max_keys: int, how: str
) -> DataFrame:
    """Join `rows`, without shuffling them, to a Bloom filter of `keys` sized for `max_keys` rows.

    Every row that equals a key (null-safe) matches exactly one block. A few false positives also
    match one, and rows with the same key always get the same result.
    """
    # Equal values of different types hash differently, so skip columns whose types do not match.
    key_hash = xxhash64(
        lit(0), *[field[0] for field in keys.dtypes if field in rows.dtypes]
    )
    num_blocks = min(max_keys // KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % (
        num_blocks * _WORDS_PER_BLOCK
    )
    block = call_function("div", word_index, lit(_WORDS_PER_BLOCK))
    word_offset = word_index % _WORDS_PER_BLOCK
    mask = reduce(
        Column.bitwiseOR, [_bit_mask(key_hash, n) for n in range(_BITS_PER_KEY)]
    )
    words = []
    conditions = [block == col(FILTER_BLOCK)]
    for n in range(_WORDS_PER_BLOCK):
        words.append(
            bit_or(when(word_offset == n, mask).otherwise(0)).alias(f"filter_word_{n}")
        )
        conditions.append(
            (word_offset != n) | (col(f"filter_word_{n}").bitwiseAND(mask) == mask)
        )
    return rows.join(
        broadcast(keys.groupBy(block.alias(FILTER_BLOCK)).agg(*words)), conditions, how
    )


def make_key_filter(
    keys: DataFrame, max_keys: int, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that semi-joins a table to `keys`, which has at most `max_keys` rows.

    A small key set is broadcast, so the table is scanned but not shuffled. Otherwise, rows that
    pass a Bloom filter go into a shuffle join. Later steps must not rely on that join's
    partitioning, or its skewed partitions could not be split. Callers that join on the keys anyway
    can disable `exact`, which skips the shuffle but keeps a few false positives.
    """

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        if can_broadcast(keys.sparkSession, max_keys):
            matched = rows.join(broadcast(keys), keys.columns, "left_semi")
        else:
            matched = join_bloom_filter(rows, keys, max_keys, "left_semi")
            if exact:
                matched = erase_partitioning(
                    join_skewed(matched, keys.distinct(), keys.columns, "semi")
                )
        return matched.select(*rows.columns)

    return filter_by_keys


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` on all columns of `keys`, using null-safe equality."""
    excluded_keys = keys.toDF(*[f"unwanted_{name}" for name in keys.columns])
    conditions = [
        col(name).eqNullSafe(col(f"unwanted_{name}")) for name in keys.columns
    ]
    return rows.join(excluded_keys, conditions, "left_anti")


def bloom_anti_join_keys(rows: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Run `anti_join_keys` with a Bloom pre-filter, for key sets too large to broadcast.

    `rows` is scanned twice, but only possible matches are shuffled.
    """
    unmatched, candidates = (
        join_bloom_filter(rows, keys, max_keys, how) for how in ("anti", "semi")
    )
    return unmatched.unionByName(anti_join_keys(candidates, keys))


def join_skewed(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to the result of an aggregation or join on the same keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, and a side that is already partitioned by the key would not be shuffled again.
    """
    return rows.join(erase_partitioning(per_key), list(keys), how)


def _bit_mask(key_hash: Column, n: int) -> Column:
    """Return a 64-bit mask with one bit set, selected by the `n`th six-bit group of the hash."""
    position = shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)

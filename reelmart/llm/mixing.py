"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated until its target is met, and split into
blocks with a fixed word count. Each slot in the mixture gets a point from a golden-ratio sequence
and is assigned to a source by cumulative weight. A source's n-th slot holds its n-th block. As a
result, the source proportions hold over every contiguous range of the mixture, not just overall.

A word is a run of characters other than ASCII whitespace. Null text has no words, and documents
without words are never sampled. A null source is treated as a regular source, and duplicate rows
count as separate documents. Output is deterministic for the same rows and seed, regardless of
partitioning.

Long documents span multiple blocks. Other columns are ignored, and input without any words
produces an empty mixture.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from reelmart.llm import arrays
from reelmart.llm.documents import (
    row_key,
    with_global_running_aggregates,
    settle,
    text_or_empty,
)
from reelmart.operators.ordered import Groups, sum_before

BLOCK_WORDS = 2048
MAX_EPOCHS = 3

_WORD = r"[^\x20\x09-\x0D]++"
_SPACE = r"[\x20\x09-\x0D]*+"

# Points per cell. Binning turns the range join of points to source intervals into an equi-join.
_CELL_POINTS = 1024


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = settle(documents.select("source").distinct())
    indexed_sources = with_global_running_aggregates(
        sources, [asc_nulls_last("source")], number=sum_before(lit(1))
    )
    weight = lit([float(value) for value in weight_cycle])[
        col("number") % len(weight_cycle)
    ]
    return indexed_sources.select("source", weight.alias("weight"))


class SourceMixture:
    """A mixture of documents (`doc_id`, `text`, `source`) by `weights` (`source`, `weight`).

    The word budget is `budget_share` times the total word count. Each source is capped at
    `max_epochs` epochs, and any shortfall is redistributed to the others by weight. Sources without
    a positive weight are excluded. Each source's last block is truncated at its target, rounded to
    a whole word.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
    ):
        if budget_share < 0 or max_epochs < 1 or block_words < 1:
            raise ValueError(
                "the budget may not be negative; epochs and blocks must be positive"
            )
        self._documents = documents
        word_count = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
        doc_sizes = settle(
            documents.select(
                row_key(), "source", _source_key(), word_count.alias("size")
            )
        )
        targets = _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
        shuffle_order = [xxhash64(lit(seed), "row_key"), "row_key"]
        doc_offsets = Groups.measure(doc_sizes, "source_key").scan(
            doc_sizes, shuffle_order, offset=sum_before(col("size"))
        )
        self._placed = settle(doc_offsets).join(targets, "source_key")
        blocks = _split_into_blocks(self._placed, max_epochs, block_words)
        self._pieces = blocks.join(
            _schedule_blocks(targets, block_words), ["source_key", "block"]
        )

    def usage(self) -> DataFrame:
        """Return per-document usage.

        Columns are `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source`.
        """
        join_keys = ["source_key", "offset", "row_key"]
        sampled_word_counts = self._pieces.groupBy(join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self._placed.join(sampled_word_counts, join_keys, "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def texts(self) -> DataFrame:
        """Return the mixture, with one row per document segment in each block.

        `slot` orders the blocks and `position` is the word offset within a block. A segment is
        `n_words` words starting at `first_word`, including trailing whitespace, from the given
        `epoch` of its source.
        """
        segment_struct = struct(
            "slot", "position", "source", "epoch", "first_word", "n_words"
        )
        segments_by_doc = self._pieces.groupBy("row_key").agg(
            collect_list(segment_struct).alias("pieces")
        )

        def extract_segments(words: Column) -> Column:
            def with_text(segment: Column) -> Column:
                segment_words = arrays.between(
                    words, segment.first_word, segment.first_word + segment.n_words
                )
                return segment.withField("text", array_join(segment_words, ""))

            return transform("pieces", with_text)

        words = regexp_extract_all("text", lit(_WORD + _SPACE), 0)
        return (
            self._documents.select(row_key(), "text")
            .repartition("row_key")
            .dropDuplicates(["row_key"])
            .join(segments_by_doc, "row_key")
            .select("row_key.doc_id", inline(arrays.bind_once(words, extract_segments)))
        )


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride near `num_slots` / golden ratio whose multiples visit every slot once.

    Among nearby coprime candidates, pick the one with the smallest sum of continued fraction terms,
    since that sum bounds the discrepancy of the resulting points.
    """

    def continued_fraction_sum(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = (math.isqrt(5 * num_slots * num_slots) - num_slots) // 2
    candidates = sorted(
        range(max(1, ideal_stride - 64), ideal_stride + 65),
        key=lambda stride: abs(stride - ideal_stride),
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, num_slots) == 1),
        key=continued_fraction_sum,
    )


def _source_key() -> Column:
    return to_json(struct(col("source").cast("string"))).alias("source_key")


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's `source_size`, `target` and `quota` (the target in whole words).

    Uses water-filling: sources are exhausted in order of words per unit weight. For each source,
    assuming all earlier ones are exhausted gives a candidate allocation of words per unit weight.
    The actual allocation is the maximum of these candidates.
    """
    weight = col("weight")
    capacity = max_epochs * col("source_size")
    positive_weights = (
        weights.filter(weight > 0)
        .groupBy(_source_key())
        .agg(F.max(weight).alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = settle(source_sizes.join(positive_weights, "source_key", "left"))
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = with_global_running_aggregates(
        sources.filter(weight.isNotNull()),
        [capacity / weight, "source_key"],
        dry_words=sum_before(capacity),
        dry_weight=sum_before(weight),
    )
    remaining_weight = greatest(lit(total_weight) - col("dry_weight"), weight)
    remaining_words = budget_share * (total_words or 0) - col("dry_words")
    [words_per_weight] = running_totals.agg(
        F.max(remaining_words / remaining_weight)
    ).first()
    target = least(
        capacity.cast("double"), (words_per_weight or 0.0) * zeroifnull(weight)
    )
    quota = F.round(target).cast("long")
    return settle(
        sources.select(
            "source_key", "source_size", target.alias("target"), quota.alias("quota")
        )
    )


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents into segments at block boundaries in their source's repeated word stream."""
    doc_start = col("epoch") * col("source_size") + col("offset")
    doc_end = least(doc_start + col("size"), "quota")
    block_start = col("block") * block_words
    segment_start = greatest(doc_start, block_start)
    overlapping_blocks = sequence(
        _div(doc_start, block_words), _div(doc_end - 1, block_words)
    )
    return (
        doc_offsets.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(doc_start < doc_end)
        .withColumn("block", explode(overlapping_blocks))
        .withColumns(
            {
                "position": segment_start - block_start,
                "first_word": segment_start - doc_start,
                "n_words": least(doc_end, block_start + block_words) - segment_start,
            }
        )
    )


def _schedule_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each `slot` a `source_key` and a `block` (its rank among that source's slots).

    The points form a permutation of the slot indices, so each source gets exactly as many slots as
    it needs.
    """
    num_blocks = _div(col("quota") + block_words - 1, block_words)
    low = col("low")
    high = col("low") + num_blocks - 1
    intervals = with_global_running_aggregates(
        targets.filter(num_blocks > 0), ["source_key"], low=sum_before(num_blocks)
    )
    cells = explode(sequence(_div(low, _CELL_POINTS), _div(high, _CELL_POINTS)))

    num_slots = targets.agg(F.sum(num_blocks)).first()[0] or 1
    point = (
        col("id").cast("decimal(19,0)") * golden_ratio_stride(num_slots) % num_slots
    ).cast("long")
    slots = settle(
        targets.sparkSession.range(num_slots)
        .select(col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", _div(col("point"), _CELL_POINTS))
        .join(intervals.withColumn("cell", cells), "cell")
        .filter(col("point").between(low, high))
        .select("slot", "source_key")
    )
    return Groups.measure(slots, "source_key").scan(
        slots, ["slot"], block=sum_before(lit(1))
    )

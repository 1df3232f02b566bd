"""A quality classifier based on importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
bag-of-n-grams models over hashed features represent the target text and the raw corpus. A
document's importance weight is its likelihood ratio under the two models. Taking the top k by log
weight plus Gumbel noise gives a weighted sample of k documents without replacement. Multiple
criteria are sampled separately in the same two scans, and only their intersection is kept.

Texts with no tokens, including nulls, have no weight and are never kept. The noise is a hash of the
row's id and text, so it is deterministic across reruns and task retries. Rows with the same id and
text are kept or dropped together, even if the sample then exceeds k. A criterion with no labels
rejects nothing.

Texts are never truncated, other columns pass through unchanged, and an empty input produces an
empty result.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.documents import (
    to_keyed_rows,
    with_global_running_aggregates,
    settle,
    resolve_labels,
)
from reelmart.llm.tokens import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    iter_text_slices,
    tokenize,
)
from reelmart.operators.ordered import sum_before

# Maximum number of labelled documents used to fit the target models. Their labels are broadcast.
MAX_LABELLED = 100_000

# Number of hash buckets per n-gram length.
HASH_BUCKETS = 1 << 19

# Counts are split into `_PARTS` shards and summed in two stages: per task group, then globally.
_PARTS = 256
_TASKS_PER_SUM = 512
_SPARSE_SCHEMA = "part bigint, cells array<int>, counts array<bigint>"

# The threshold is the midpoint of two labelled scores, capped at the lower score plus the typical
# range of Gumbel noise. The higher score is inflated, as the target model was fitted on its text.
_NOISE_REACH = 5.0

# Log ratios are scaled by their evidence raised to this power. It is high so that the many words
# associated with a label purely by chance cannot together outweigh a few informative ones.
_SHRINKAGE_EXPONENT = 4


@dataclass(frozen=True)
class Criterion:
    """A selection criterion targeting documents whose `name` label is true.

    Features are n-grams of up to `longest` tokens. The target model is smoothed towards the raw
    model by adding `pseudo_count` to each feature in both. A feature gets full weight if the models
    differ by a factor of `min_factor` and its document frequencies under positive and negative
    labels differ by `significance` standard deviations. Below either threshold, its weight shrinks
    with the evidence, so rare features still contribute.

    `share` is the sampling fraction. It defaults to the positive label rate, which assumes the
    labels are representative. Alternatively, `miss_cost` selects the sample size that minimizes
    misclassification cost on the labels: `miss_cost` per false negative and 1 per false positive.
    """

    name: str
    longest: int = 2
    pseudo_count: float = 16.0
    significance: float = 0.0
    min_factor: float = 1.0
    share: float | None = None
    miss_cost: float | None = None

    def __post_init__(self) -> None:
        if self.share is not None and self.miss_cost is not None:
            raise ValueError(
                "either share or miss_cost sets the size of the sample, not both"
            )

    def log_ratios(
        self,
        raw_counts: np.ndarray,
        target_counts: np.ndarray,
        pos_doc_freq: np.ndarray,
        neg_doc_freq: np.ndarray,
    ) -> np.ndarray:
        """Return the target-to-raw log probability ratio for each n-gram length and bucket."""
        expected = raw_counts * _count_ratio(target_counts, raw_counts)
        ratios = np.log(target_counts + self.pseudo_count) - np.log(
            expected + self.pseudo_count
        )
        if self.min_factor > 1:
            ratios *= _shrinkage(np.abs(ratios), np.log(self.min_factor))
        if self.significance:
            ratios *= _shrinkage(
                _deviance(pos_doc_freq, neg_doc_freq), self.significance**2
            )
        return ratios


# Poor writing affects the whole text. Toxicity shows in only a few words, so that signal must not
# be masked by noise from all the other words.
WELL_WRITTEN = Criterion("well_written", miss_cost=2)
HARMLESS = Criterion(
    "harmless", longest=1, pseudo_count=0.1, significance=4, min_factor=8, miss_cost=2
)


class ImportanceSample:
    """An importance sample fitted on `labels`, which has `doc_id` and a boolean per criterion."""

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        criteria: Sequence[Criterion] = (WELL_WRITTEN, HARMLESS),
        max_labelled: int = MAX_LABELLED,
        seed: int = 0,
    ):
        self._documents = documents
        names = [criterion.name for criterion in criteria]
        matched_labels_df = settle(
            resolve_labels(labels, *names).join(
                documents.select("doc_id"), "doc_id", "semi"
            )
        )
        train_labels_df = matched_labels_df.orderBy(
            xxhash64(lit(seed), "doc_id")
        ).limit(max_labelled)
        text_df = documents.select("doc_id", "text").join(
            broadcast(train_labels_df), "doc_id", "left"
        )

        groups = []
        for spec in criteria:
            label = col(spec.name)
            max_tested_n = spec.longest if spec.significance else 0
            groups += [
                (label, spec.longest, False),
                (label, max_tested_n, True),
                (~label, max_tested_n, True),
            ]
        counts = _count_features(text_df, groups)
        ratios = [
            criterion.log_ratios(counts[0], *group_counts)
            for criterion, group_counts in zip(
                criteria, np.split(counts[1:], len(criteria))
            )
        ]
        models = documents.sparkSession.sparkContext.broadcast(
            np.array(ratios, np.float32)
        )
        self._weigh = partial(_with_log_weights, names=names, models=models)
        self._weighed = settle(self._weigh(to_keyed_rows(documents)).drop("row"))

        positive_rates = matched_labels_df.agg(
            *[avg(col(name).cast("int")) for name in names]
        ).first()
        labelled_df = self._weighed.join(
            matched_labels_df, col("row_key.doc_id") == col("doc_id")
        )
        filters = []
        for criterion, positive_rate in zip(criteria, positive_rates):
            score = col(f"{criterion.name}_log_weight") + _gumbel_noise(
                criterion.name, seed
            )
            if criterion.miss_cost is None:
                fraction = next(
                    x for x in (criterion.share, positive_rate, 1.0) if x is not None
                )
                filters.append(_in_top_fraction(self._weighed, score, fraction))
            else:
                filters.append(_above_min_cost_threshold(labelled_df, score, criterion))
        self._is_kept = reduce(operator.and_, filters)

    def report(self) -> DataFrame:
        """Return `doc_id`, each `<criterion>_log_weight` and `kept` for every document."""
        report_df = self._weighed.select(
            "row_key.doc_id", "*", self._is_kept.alias("kept")
        )
        return report_df.drop("row_key")

    def selected(self) -> DataFrame:
        """Return sampled documents with all columns, recomputing weights to avoid a shuffle."""
        return (
            self._weigh(to_keyed_rows(self._documents))
            .filter(self._is_kept)
            .select("row.*")
        )


def _count_ratio(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return (part.sum(axis=1) / np.maximum(total.sum(axis=1), 1))[:, None]


def _shrinkage(evidence: np.ndarray, threshold: float) -> np.ndarray:
    return np.clip(evidence / threshold, 0, 1) ** _SHRINKAGE_EXPONENT


def _deviance(counts_a: np.ndarray, counts_b: np.ndarray) -> np.ndarray:
    """Return each feature's G statistic under the null hypothesis of equal rates in both sets."""
    pooled = counts_a + counts_b
    return 2 * sum(
        counts
        * np.log(
            np.maximum(counts, 1)
            / np.where(counts > 0, pooled * _count_ratio(counts, pooled), 1)
        )
        for counts in (counts_a, counts_b)
    )


def _hash_ngrams(
    texts: list[bytes], max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and text indices of all n-grams, for each n from 1 to `max_n`."""
    tokens = tokenize(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    text_indices = tokens.owners()
    remaining = tokens.remaining()
    for lookahead, hashes in enumerate(tokens.ngram_hashes(max_n)):
        is_complete = remaining > lookahead
        yield (hashes[is_complete] % np.uint64(HASH_BUCKETS)).view(
            np.int64
        ), text_indices[is_complete]


def _count_features(
    text_df: DataFrame, groups: list[tuple[Column, int, bool]]
) -> np.ndarray:
    """Count features by model, n-gram length and bucket: the full corpus first, then each group.

    Each group is a tuple of a filter condition, a maximum n-gram length, and whether to count
    document frequency (once per text) rather than term frequency.
    """
    conditions, max_lengths, distinct_flags = zip(*groups)
    max_n = max(max_lengths)
    text_df = text_df.select(
        "text", *[cond.alias(str(i)) for i, cond in enumerate(conditions)]
    )
    shape = 1 + len(groups), max_n, HASH_BUCKETS
    shard_size = int(np.prod(shape)) // _PARTS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            masks = [
                np.asarray(column.fill_null(False)) for column in batch.columns[1:]
            ]
            for offset, text_slice in iter_text_slices(batch["text"]):
                for length_idx, (buckets, text_indices) in enumerate(
                    _hash_ngrams(text_slice, max_n)
                ):
                    np.add.at(counts[0, length_idx], buckets, 1)
                    for model, mask, max_length, distinct in zip(
                        counts[1:], masks, max_lengths, distinct_flags
                    ):
                        if length_idx < max_length:
                            in_group = mask[offset + text_indices]
                            features = buckets[in_group]
                            if distinct:
                                features = (
                                    np.unique(
                                        text_indices[in_group] * HASH_BUCKETS + features
                                    )
                                    % HASH_BUCKETS
                                )
                            np.add.at(model[length_idx], features, 1)
        yield _to_sparse_batch(np.arange(_PARTS), counts.reshape(_PARTS, shard_size))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shard_size, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                *(batch[name].flatten().to_numpy() for name in ("cells", "counts")),
            )
        yield _to_sparse_batch(batch["part"][:1], [totals])

    counts_df = text_df.mapInArrow(count_partition, _SPARSE_SCHEMA)
    counts_df = counts_df.withColumn(
        "tasks", floor(spark_partition_id() / _TASKS_PER_SUM)
    )
    for keys in (["part", "tasks"], ["part"]):
        counts_df = counts_df.groupBy(keys).applyInArrow(merge_counts, _SPARSE_SCHEMA)
    counts = np.zeros((_PARTS, shard_size))
    for shard_id, indices, shard_counts in zip(*counts_df.toArrow().columns):
        counts[shard_id.as_py(), indices.values.to_numpy()] = shard_counts.values
    return counts.reshape(shape)


def _to_sparse_batch(
    shard_ids: Sequence[int], shards: Sequence[np.ndarray]
) -> pa.RecordBatch:
    indices = [np.flatnonzero(shard).astype(np.int32) for shard in shards]
    counts = [shard[nonzero] for shard, nonzero in zip(shards, indices)]
    return pa.record_batch({"part": shard_ids, "cells": indices, "counts": counts})


def _with_log_weights(
    rows: DataFrame, names: list[str], models: Broadcast
) -> DataFrame:
    """Add each criterion's log weight to `to_keyed_rows` output. Only the text leaves the JVM."""

    def compute_log_weights(texts: list[bytes]) -> list[np.ndarray | None]:
        ngrams = list(_hash_ngrams(texts, models.value.shape[1]))
        totals = np.zeros((len(names), len(texts)))
        for length_idx, (buckets, text_indices) in enumerate(ngrams):
            for total, model in zip(totals, models.value):
                total += np.bincount(
                    text_indices, model[length_idx][buckets], len(texts)
                )
        token_counts = np.bincount(ngrams[0][1], minlength=len(texts))
        return [
            weights if count else None for weights, count in zip(totals.T, token_counts)
        ]

    @arrow_udf("array<double>")
    def log_weights_udf(texts: pa.Array) -> pa.Array:
        weights = [
            w
            for _, text_slice in iter_text_slices(texts)
            for w in compute_log_weights(text_slice)
        ]
        return pa.array(weights, pa.list_(pa.float64()))

    log_weights = log_weights_udf("row.text")
    return rows.withColumns(
        {f"{name}_log_weight": log_weights[i] for i, name in enumerate(names)}
    )


def _gumbel_noise(name: str, seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(name), lit(seed), "row_key"), 12)
    return -log(-log((bits + 0.5) / 2.0**52))


def _in_top_fraction(rows: DataFrame, score: Column, fraction: float) -> Column:
    """Build a filter for the top `fraction` of scores, using an exact range-partitioned ranking."""
    scores_df = rows.select(score.alias("key")).dropna()
    ranked_df = with_global_running_aggregates(
        scores_df, [desc("key")], greater=sum_before(lit(1))
    )
    [threshold] = (
        ranked_df.filter(col("greater") < round(fraction * scores_df.count()))
        .agg(F.min("key"))
        .first()
    )
    return coalesce(score >= lit(threshold), lit(False))


def _above_min_cost_threshold(
    labelled_df: DataFrame, score: Column, criterion: Criterion
) -> Column:
    """Build the top-k filter that minimizes misclassification cost. Ties go to the largest k."""
    label = col(criterion.name)
    gain = F.sum(when(label, criterion.miss_cost).when(~label, -1)).alias("gain")
    gains_df = settle(labelled_df.groupBy(score.alias("key")).agg(gain).dropna())
    ranked_df = with_global_running_aggregates(
        gains_df, [desc("key")], above=sum_before(col("gain"))
    )
    best_threshold = min_by("key", struct(-col("above"), "key"))
    reduces_cost = F.max("above") > F.sum("gain")
    [max_rejected] = ranked_df.agg(when(reduces_cost, best_threshold)).first()
    if max_rejected is None:
        return score.isNotNull()
    [min_accepted] = (
        gains_df.filter(col("key") > max_rejected).agg(F.min("key")).first()
    )
    margin = (
        _NOISE_REACH
        if min_accepted is None
        else min(_NOISE_REACH, (min_accepted - max_rejected) / 2)
    )
    return coalesce(score > max_rejected + margin, lit(False))

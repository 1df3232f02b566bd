"""Detect near duplicates with weighted MinHash over TF-IDF shingles, verified by weighted Jaccard.

Texts that share an LSH band are candidates, and are linked if their exact similarity meets the
threshold. A duplicate class (cluster) is a connected component of the links. Buckets are neither
capped nor expanded into all pairs:

1. Exact duplicates are collapsed before shingles are counted.
2. Texts with too much weight on private shingles (found in no other text) cannot be linked and are
   pruned.
3. Each text in an LSH bucket is compared with the bucket's pivot. This resolves most buckets.
4. Texts in unresolved buckets are regrouped by their rarest shingles (prefix filtering: any two
   similar texts share at least one) and compared with pivots again.
5. Texts in such a group that are still in different clusters are compared unless a bound proves
   them dissimilar. This loses no link that an all-pairs comparison of every bucket would find.

Null text is treated as empty. Texts without words only match exact duplicates. Each row is
clustered by its own text, even if ids are null or duplicated.

Texts are never truncated. If two texts share the minimum id, a hash decides which one to keep.
Other columns pass through unchanged, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    isnull,
    least,
    left,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.documents import to_keyed_rows, row_key, settle, text_or_empty
from reelmart.llm.shingle_weights import WeightingConfig, build_shingle_vectors
from reelmart.llm.weighted_minhash import common_weight, consistent_samples
from reelmart.operators.components import connected_components
from reelmart.operators.joins import join_skewed
from reelmart.sources.folders import delete_materialized

# Prevents rounding error from dropping pairs whose similarity equals the threshold.
_TOLERANCE = 1e-9

# For pruning, a bucket's texts are binned into cells of this width, each salted into this many parts.
_CELL_WIDTH = 0.025
_CELL_PARTS = 8

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings.

    With the defaults, the false negative rate for a pair at the threshold is three in a million.
    """

    threshold: float = 0.8
    bands: int = 24
    samples_per_band: int = 4
    weighting: WeightingConfig = field(default_factory=WeightingConfig)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.bands, self.samples_per_band) < 1:
            raise ValueError(
                "the threshold lies in (0, 1], and a signature needs samples"
            )


DEFAULT_SIMILARITY = SimilarityConfig()


class NearDuplicates:
    """Groups documents into classes of exact and near duplicates."""

    def __init__(
        self, documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
    ):
        self._documents = documents
        threshold = config.threshold - _TOLERANCE
        row_bytes = octet_length(text_or_empty()) + _ROW_BYTES
        rows = settle(
            documents.select("doc_id", row_key(), _text_id(), row_bytes.alias("bytes"))
        )
        text_stats = settle(
            rows.groupBy("text_id").agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("rows"),
                F.sum("bytes").alias("bytes"),
            )
        )
        num_distinct_texts, total_bytes = text_stats.agg(
            count("*"), zeroifnull(F.sum("bytes"))
        ).first()
        exact_duplicates = rows.join(text_stats, "text_id").filter(
            ~col("doc_id").eqNullSafe(col("first_id"))
        )
        vectors = build_shingle_vectors(
            documents.select("doc_id", _text_id(), "text"),
            settle(exact_duplicates.select("doc_id", "text_id")),
            num_distinct_texts,
            total_bytes,
            config.weighting,
            min_shared=threshold,
        )
        vectors = settle(vectors)
        clusters = cluster_similar_texts(
            _lsh_band_buckets(vectors, config), vectors, threshold
        )
        delete_materialized(vectors)
        self._rows = rows.join(
            _assign_duplicate_classes(text_stats, clusters), "text_id"
        )

    def report(self) -> DataFrame:
        """Return `doc_id`, `class_id` (the class's minimum id), `class_size` and `kept` per row."""
        return self._rows.select(
            "doc_id", "class_id", "class_size", _is_kept().alias("kept")
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the minimum id in each class, with all its columns."""
        retained_keys = settle(self._rows.filter(_is_kept()).select("row_key"))
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy("row_key")
        )
        return (
            to_keyed_rows(self._documents)
            .join(retained_keys, "row_key", "left_semi")
            .withColumn("repeat", row_number)
            .filter(col("repeat") == 1)
            .select("row.*")
        )


def cluster_similar_texts(
    buckets: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return `text_id` and `family` (cluster id) for texts with a match in any of their buckets."""
    is_link = col("similarity") >= threshold
    members, band_scores = _compare_with_pivots(buckets, vectors)
    below_threshold = band_scores.filter(~is_link).toDF(
        "text_id", "pivot", "similarity"
    )
    unresolved_buckets = (
        members.join(below_threshold, ["text_id", "pivot"]).select("bucket").distinct()
    )
    unresolved_ids = (
        join_skewed(buckets, unresolved_buckets, ["bucket"], "left_semi")
        .select("text_id")
        .distinct()
    )

    prefix_buckets = _prefix_filter_buckets(
        vectors.join(unresolved_ids, "text_id", "left_semi"), threshold
    )
    members, prefix_scores = _compare_with_pivots(prefix_buckets, vectors)
    clusters = _cluster_links(band_scores.union(prefix_scores).filter(is_link))

    unresolved_pairs = settle(
        find_unresolved_pairs(
            _with_clusters(members, prefix_scores, clusters), threshold
        )
    )
    if unresolved_pairs.isEmpty():
        return clusters
    additional_links = (
        _compare(unresolved_pairs, vectors).filter(is_link).select("a", "b")
    )
    return (
        clusters
        if additional_links.isEmpty()
        else _cluster_links(additional_links.union(clusters))
    )


def find_unresolved_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the cross-cluster pairs in each bucket that the similarity bounds cannot prune.

    Each such pair includes an outlier (`is_stray`), a text outside its pivot's cluster. The
    triangle inequality bounds the difference between two similar texts' similarities to the pivot,
    and their private weights bound their overlap. Outliers are checked against cell-level bounds
    first, so most pairs are never generated.
    """
    cell = xxhash64(
        "bucket",
        floor(col("similarity") / _CELL_WIDTH),
        floor(_pivot_cost() / _CELL_WIDTH),
        pmod(xxhash64("text_id"), lit(_CELL_PARTS)),
    )
    pruning_cols = ["family", "similarity", "shared", "private"]
    members = members.withColumns(
        {"cell": cell, "traits": struct(*pruning_cols, _pivot_cost())}
    )
    low, high = [
        struct(
            *[
                agg_fn(f"traits.{name}").alias(name)
                for name in [*pruning_cols, "oddness"]
            ]
        )
        for agg_fn in (F.min, F.max)
    ]
    cell_bounds = members.groupBy("bucket", "cell").agg(
        low.alias("low"), high.alias("high")
    )
    outliers = members.filter("is_stray").select(
        "bucket", col("text_id").alias("stray_id"), col("traits").alias("stray")
    )
    return (
        outliers.join(cell_bounds, "bucket")
        .filter(_may_link(col("stray"), col("low"), col("high"), threshold))
        .select("cell", "stray_id", "stray")
        .join(members.select("cell", "text_id", "traits"), "cell")
        .filter(_may_link(col("stray"), col("traits"), col("traits"), threshold))
        .select(least("stray_id", "text_id"), greatest("stray_id", "text_id"))
        .toDF("a", "b")
        .distinct()
    )


def _may_link(text: Column, low: Column, high: Column, threshold: float) -> Column:
    """Check if a text could link to one in another cluster with `traits` in [`low`, `high`]."""
    max_intersection = least(text.shared, high.shared)
    min_union = greatest(text.shared, low.shared) + text.private + low.private
    return (
        ((text.family != low.family) | (text.family != high.family))
        & text.similarity.between(
            low.similarity - 1 + threshold, high.similarity + 1 - threshold
        )
        & (threshold * (1 + text.oddness + low.oddness) <= 1)
        & (max_intersection >= threshold * min_union)
    )


def _text_id() -> Column:
    return unhex(left(sha2(text_or_empty(), 256), lit(32))).alias("text_id")


def _pivot_cost() -> Column:
    """Return the ratio of private to shared weight.

    It is lowest for the original text a cluster was derived from, making that text the best pivot.
    """
    return (col("private") / col("shared")).alias("oddness")


def _is_kept() -> Column:
    return col("doc_id").eqNullSafe(col("class_id")) & (
        col("text_id") == col("kept_text")
    )


def _lsh_band_buckets(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each text one LSH bucket per signature band that could match another text.

    A text's private shingles are sampled as one feature, which preserves collision probabilities.
    """
    signature_shape = config.bands, config.samples_per_band

    def hash_bands(
        text_id: bytes, private_weight: float, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple:
        features = shingles.view(np.uint64)
        if private_weight:
            features = np.append(features, np.frombuffer(text_id, np.uint64, 1))
            weights = np.append(weights, private_weight)
        sampled_indices, samples = consistent_samples(
            features, weights, signature_shape[0] * signature_shape[1]
        )
        can_match = (
            (sampled_indices < len(shingles)).reshape(signature_shape).all(axis=1)
        )
        buckets = samples.reshape(signature_shape).sum(axis=1)[can_match].view(np.int64)
        return buckets, np.zeros(len(buckets))

    return _assign_buckets(vectors, hash_bands)


def _prefix_filter_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Bucket each text by every shingle that could be the rarest it shares with a similar text.

    A bucket only covers pairs that share no rarer shingle, so rarer shingles count as private
    within that bucket.
    """

    def select_prefix(
        _: bytes, private_weight: float, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple:
        preceding_weight = np.cumsum(weights) - weights
        in_prefix = weights.sum() - preceding_weight >= threshold * (
            weights.sum() + private_weight
        )
        return shingles[in_prefix], preceding_weight[in_prefix]

    return _assign_buckets(vectors, select_prefix)


def _assign_buckets(vectors: DataFrame, bucket_fn: Callable[..., tuple]) -> DataFrame:
    """Return `text_id`, `bucket`, `shared` and `private` for each bucket assigned to a vector.

    `bucket_fn` returns a vector's buckets and, for each one, the amount of shared weight to treat
    as private in that bucket.
    """

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scalar_columns = [
                batch[name].to_pylist() for name in ("text_id", "private")
            ]
            buckets, skipped_weights = zip(
                *map(
                    bucket_fn,
                    *scalar_columns,
                    *_list_columns_to_numpy(batch, "shingles", "weights"),
                )
            )
            yield (
                batch.select(["text_id", "shared", "private"])
                .append_column("bucket", pa.array(buckets, pa.list_(pa.int64())))
                .append_column(
                    "passed", pa.array(skipped_weights, pa.list_(pa.float64()))
                )
            )

    array_fields = "bucket array<bigint>, passed array<double>"
    schema = f"text_id binary, shared double, private double, {array_fields}"
    bucketed = settle(vectors.mapInArrow(bucket_batches, schema))
    skipped_weight = col("passed")
    return (
        bucketed.select(
            "text_id", "shared", "private", inline(arrays_zip("bucket", "passed"))
        )
        .withColumns(
            {
                "shared": col("shared") - skipped_weight,
                "private": col("private") + skipped_weight,
            }
        )
        .drop("passed")
    )


def _list_columns_to_numpy(
    batch: pa.RecordBatch, *names: str
) -> list[list[np.ndarray]]:
    return [
        [list_scalar.values.to_numpy() for list_scalar in batch[name]] for name in names
    ]


def _compare_with_pivots(
    buckets: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the non-pivot bucket members with their `pivot`, and their similarities to it."""
    pivot = F.min(struct(_pivot_cost(), "text_id")).text_id.alias("pivot")
    pivots = (
        buckets.groupBy("bucket")
        .agg(pivot, count("*").alias("texts"))
        .filter("texts > 1")
    )
    members = join_skewed(buckets, pivots.drop("texts"), ["bucket"])
    members = settle(members.filter("text_id != pivot"))
    return members, _compare(members.select("text_id", "pivot").distinct(), vectors)


def _compare(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact weighted Jaccard `similarity` for each pair of text ids (`a`, `b`)."""

    def aliased_vectors(side: str) -> DataFrame:
        total_weight = col("shared") + col("private")
        projected = vectors.select("text_id", total_weight, "shingles", "weights")
        return projected.toDF(
            side, f"{side}_total", f"{side}_shingles", f"{side}_weights"
        )

    def compute_similarities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_columns = _list_columns_to_numpy(
                batch, "a_shingles", "a_weights", "b_shingles", "b_weights"
            )
            intersection = list(map(common_weight, *list_columns))
            union = (
                batch["a_total"].to_numpy() + batch["b_total"].to_numpy() - intersection
            )
            yield batch.select(["a", "b"]).append_column(
                "similarity", pa.array(intersection / union)
            )

    paired_vectors = (
        pairs.toDF("a", "b")
        .join(aliased_vectors("a"), "a")
        .join(aliased_vectors("b"), "b")
    )
    return settle(
        paired_vectors.mapInArrow(
            compute_similarities, "a binary, b binary, similarity double"
        )
    )


def _cluster_links(links: DataFrame) -> DataFrame:
    return settle(
        connected_components(links.select("a", "b")).toDF("text_id", "family")
    )


def _with_clusters(
    members: DataFrame, pivot_scores: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Add each member's pivot `similarity`, cluster id (`family`) and outlier flag (`is_stray`)."""
    cluster_id = coalesce("family", "text_id")
    pivot_cluster_id = coalesce("pivot_family", "pivot")
    assignments = (
        pivot_scores.toDF("text_id", "pivot", "similarity")
        .join(clusters, "text_id", "left")
        .join(clusters.toDF("pivot", "pivot_family"), "pivot", "left")
        .withColumns({"family": cluster_id, "is_stray": cluster_id != pivot_cluster_id})
    )
    return settle(
        members.join(assignments, ["text_id", "pivot"]).drop("pivot", "pivot_family")
    )


def _assign_duplicate_classes(text_stats: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return `class_id`, `class_size` and the class representative (`kept_text`) per `text_id`."""
    representative = F.min(struct(isnull("first_id"), "first_id", "text_id"))
    classes = (
        text_stats.join(clusters, "text_id")
        .groupBy("family")
        .agg(representative.alias("first"), F.sum("rows").alias("class_size"))
    )
    return settle(
        text_stats.join(
            join_skewed(clusters, classes, ["family"]), "text_id", "left"
        ).select(
            "text_id",
            coalesce("first.first_id", "first_id").alias("class_id"),
            coalesce("class_size", "rows").alias("class_size"),
            coalesce("first.text_id", "text_id").alias("kept_text"),
        )
    )

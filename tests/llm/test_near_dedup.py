import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.llm import near_dedup, shingle_weights
from reelmart.llm.near_dedup import NearDuplicates
from reelmart.llm.tokens import mix64
from reelmart.llm.weighted_minhash import consistent_samples
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    append_clashing_values,
    edge_case_rows,
    generate_text,
    words,
)


def mutate_words(base_words: list[str], num_edits: int, seed: object) -> list[str]:
    positions = random.Random(str(seed)).sample(range(len(base_words)), num_edits)
    return [
        f"{word}{seed}" if i in positions else word for i, word in enumerate(base_words)
    ]


def brute_force_clusters(input_rows: list[tuple]) -> list[set[str]]:
    def count_shingles(text: str) -> Counter:
        tokens = text.lower().encode().split()
        return Counter(
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        )

    counts = {text or "": count_shingles(text or "") for _, text in input_rows}
    doc_freq = Counter(
        shingle for doc_counts in counts.values() for shingle in doc_counts
    )
    idf = {
        shingle: math.sqrt(1 + math.log((1 + len(counts)) / (1 + n)))
        for shingle, n in doc_freq.items()
    }
    totals = {
        text: sum(idf[shingle] * n for shingle, n in doc_counts.items())
        for text, doc_counts in counts.items()
    }
    clusters = {text: {text} for text in counts}
    for a, b in combinations(sorted(counts, key=len), 2):
        intersection = sum(
            idf[shingle] * n for shingle, n in (counts[a] & counts[b]).items()
        )
        if (
            intersection
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [clusters[text or ""] for _, text in input_rows]


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    features = mix64(np.arange(1, 301, dtype=np.uint64))
    weights_a, weights_b = np.random.default_rng(0).lognormal(size=(2, 300))
    samples = [
        consistent_samples(features, weights, 4000)[1]
        for weights in (weights_a, weights_b)
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(samples[0] == samples[1]) == pytest.approx(similarity, abs=0.025)


def test_clusters_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 100_000)
    base_words = words("family", 150)
    long_doc = words("long", 30_000)
    chain = [words("chain", 200)]
    for step in range(8):
        chain.append(mutate_words(chain[-1], 3, step))
    texts = [
        *[" ".join(mutate_words(base_words, n % 9, n)) for n in range(120)],
        *map(
            " ".join,
            [*chain, long_doc, mutate_words(long_doc, 50, "x"), long_doc[:15_000]],
        ),
        *[generate_text(n, 80) for n in range(30)],
        *[
            "spam " * 100,
            "spam " * 90,
            "spam " * 50,
            "Two Words",
            "two  words",
            "words two",
        ],
    ]
    input_rows = [*enumerate(texts), *edge_case_rows(1000)]
    clusters = brute_force_clusters(input_rows)
    member_ids = [
        [doc_id for (doc_id, _), other in zip(input_rows, clusters) if other is cluster]
        for cluster in clusters
    ]
    min_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]
    assert 40 < len(member_ids[0]) < 120 and len(member_ids[120]) == 9

    dedup = NearDuplicates(documents(spark, input_rows))
    expected = zip(input_rows, min_ids, member_ids)
    assert_same_rows(
        dedup.report(),
        [
            (doc_id, min_id, len(ids), doc_id == min_id)
            for (doc_id, _), min_id, ids in expected
        ],
    )
    retained_rows = {
        row for row, min_id in zip(input_rows, min_ids) if row[0] == min_id
    }
    assert_same_rows(dedup.deduplicated(), append_clashing_values(retained_rows))


def test_clusters_similar_pair_when_neither_matches_pivot(spark):
    shingles = {
        b"pivot": [6, 7, *range(20, 28)],
        b"y": range(5, 15),
        b"z": range(6, 16),
    }
    vectors_df = spark.createDataFrame(
        [
            (text_id, 10.0, 0.0, list(features), [1.0] * 10)
            for text_id, features in shingles.items()
        ],
        from_arrow_schema(shingle_weights.VECTOR_SCHEMA),
    )
    buckets_df = vectors_df.select(
        "text_id", "shared", "private", lit(1).alias("bucket")
    )
    cluster_ids = dict(
        rows(near_dedup.cluster_similar_texts(buckets_df, vectors_df, 0.8))
    )
    assert cluster_ids.keys() == {b"y", b"z"} and cluster_ids[b"y"] == cluster_ids[b"z"]


@pytest.mark.parametrize(
    ("spellings", "most_compared"), [(1000, 15 * 3000), (1, 3000**2 // 50)]
)
def test_large_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, spellings, most_compared
):
    """With one replacement token, many texts share each edit: the worst case for the pruning bounds."""
    base_words = words("family", 150)
    pair_counts = []
    original_compare = near_dedup._compare

    def compare_spy(pairs_df, vectors_df):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, vectors_df)

    def make_variant(seed: int) -> str:
        positions = random.Random(seed).sample(range(150), 1 + seed % 5)
        replacement = seed % spellings
        return " ".join(
            str(replacement) if i in positions else word
            for i, word in enumerate(base_words)
        )

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    input_rows = enumerate([" ".join(base_words), *map(make_variant, range(3000))])
    [(max_cluster_size,)] = rows(
        NearDuplicates(documents(spark, input_rows)).report().agg(F.max("class_size"))
    )
    assert max_cluster_size > 600 and sum(pair_counts) < most_compared


def test_two_large_clusters_in_one_bucket_produce_no_candidate_pairs(spark):
    in_second_cluster = col("id") % 2 == 1
    members_df = spark.range(20_000).select(
        lit(1).alias("bucket"),
        col("id").alias("text_id"),
        in_second_cluster.cast("long").alias("family"),
        in_second_cluster.alias("is_stray"),
        when(in_second_cluster, 0.5).otherwise(0.9).alias("similarity"),
        lit(100.0).alias("shared"),
        lit(5.0).alias("private"),
    )
    assert near_dedup.find_unresolved_pairs(members_df, 0.8).isEmpty()


@pytest.mark.parametrize("given", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, given):
    assert rows(NearDuplicates(documents(spark, given)).report()) == [
        (1, 1, 1, True)
    ] * len(given)

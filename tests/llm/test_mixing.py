import math
from collections import Counter

import pytest

from reelmart.llm.mixing import (
    SourceMixture,
    assign_cyclic_weights,
    golden_ratio_stride,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import edge_case_rows, generate_text, with_clashing_columns

INPUT_ROWS = [
    *[
        (n, generate_text(n, 20 + n % 50), "hot" if n % 3 else "aZé"[n % 9 // 3])
        for n in range(300)
    ],
    (300, generate_text("long", 6000), "hot"),
    (301, "three small\twords", "😀"),
    (302, "", "\uffff"),
    (303, generate_text("nameless", 200), ""),
    *[(doc_id, text, None) for doc_id, text in edge_case_rows(400)],
]


def create_documents_df(spark, input_rows):
    return with_clashing_columns(
        spark.createDataFrame(input_rows, "doc_id bigint, text string, source string")
    )


def build_mix(docs_df, **options) -> SourceMixture:
    return SourceMixture(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), **options)


def compute_sizes_and_targets(input_rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return sizes, capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3.0 * sizes[source]
            del weights[source]


def test_mix_meets_targets_and_interleaves_sources_evenly(spark, as_if_large):
    sizes, targets = compute_sizes_and_targets(INPUT_ROWS)
    mix = build_mix(create_documents_df(spark, INPUT_ROWS), block_words=16)
    expected = [
        (
            doc_id,
            len((text or "").encode().split()),
            sizes[source],
            targets[source],
            source,
        )
        for doc_id, text, source in INPUT_ROWS
    ]
    assert_same_rows(mix.usage().drop("taken"), expected)

    words_by_source = Counter()
    words_by_doc = Counter()
    for doc_id, doc_size, source_size, target, sampled_words, source in rows(
        mix.usage()
    ):
        assert sampled_words <= doc_size * min(
            3, math.ceil(target / max(source_size, 1))
        )
        words_by_source[source] += sampled_words
        words_by_doc[doc_id] += sampled_words
    assert dict(words_by_source) == {
        source: math.floor(n + 0.5) for source, n in targets.items()
    }

    block_sizes, source_by_slot = Counter(), {}
    for doc_id, slot, position, source, _, start, count, text in rows(
        mix.texts().sort(2, 3)
    ):
        tokenized_docs = [
            doc_text.split()
            for input_id, doc_text, _ in INPUT_ROWS
            if input_id == doc_id and doc_text
        ]
        assert text.split() in [
            words[start : start + count] for words in tokenized_docs
        ]
        assert (
            position == block_sizes[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        block_sizes[slot] += count
        words_by_doc[doc_id] -= count
    assert not any(words_by_doc.values()) and list(block_sizes) == list(
        range(len(block_sizes))
    )
    assert sum(size != 16 for size in block_sizes.values()) <= len(targets)

    slot_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[src] - n * (slot + 1) / len(source_by_slot)) < 4
            for src, n in slot_counts.items()
        )


def test_usage_is_independent_of_row_order_and_partitioning(spark):
    expected_df = build_mix(create_documents_df(spark, INPUT_ROWS)).usage()
    assert_same_rows(
        build_mix(create_documents_df(spark, INPUT_ROWS[::-1]).repartition(5)).usage(),
        expected_df,
    )


def test_oversized_budget_samples_weighted_sources_for_max_epochs(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")]
    )
    weights_df = spark.createDataFrame(
        [("x", 1.0), ("y", 0.0)], "source string, weight double"
    )
    usage_df = SourceMixture(docs_df, weights_df, budget_share=10, max_epochs=2).usage()
    assert_same_rows(usage_df.select("doc_id", "taken"), [(1, 4), (2, 0), (3, 0)])


@pytest.mark.parametrize("given", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, given):
    mix = build_mix(create_documents_df(spark, given))
    assert rows(mix.usage()) == [(1, 0, 0, 0.0, 0, None)] * len(given)
    assert mix.texts().isEmpty()


@pytest.mark.parametrize("slots", [1, 2, 6, 987, 30_030, 13 * 10**9])
def test_stride_is_coprime_with_slot_count_and_follows_golden_ratio(slots):
    stride = golden_ratio_stride(slots)
    assert math.gcd(stride, slots) == 1 and abs(stride - slots * (5**0.5 - 1) / 2) < 66

import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, col

from reelmart.llm.importance import HARMLESS, Criterion, ImportanceSample
from reelmart.llm.tables import read_labels, read_table
from tests.compare import assert_same_rows, get_query_plan, rows
from tests.llm.corpus import (
    documents,
    append_clashing_values,
    edge_case_rows,
    generate_text,
)


def labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id bigint, good boolean")


def test_weights_match_unhashed_ngram_models(spark):
    texts = ["a b, c a", "a a b", "c $$ c $$ b", "b " * 600_000, "é"]
    target_ids = [0, 1]
    token_lists = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    expected = [0.0] * len(texts)
    for ngram_counts in (
        [Counter(tokens) for tokens in token_lists],
        [Counter(zip(tokens, tokens[1:])) for tokens in token_lists],
    ):
        raw_counts = sum(ngram_counts, Counter())
        target_counts = sum((ngram_counts[n] for n in target_ids), Counter())
        for n, doc_counts in enumerate(ngram_counts):
            for ngram, count in doc_counts.items():
                ratio = (target_counts[ngram] + 1) / (
                    raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1
                )
                expected[n] += count * math.log(ratio)

    labels_df = labels(
        spark, [(0, True), (1, True), (1, None), (2, True), (2, False), (None, True)]
    )
    criteria = [Criterion("good", pseudo_count=1)]
    sample = ImportanceSample(documents(spark, enumerate(texts)), labels_df, criteria)
    actual = sorted(rows(sample.report()))
    assert [row[1] for row in actual] == pytest.approx(expected, rel=1e-5)
    assert sum(row[2] for row in actual) == round(5 * 2 / 3) and not actual[3][2]


def test_samples_documents_in_proportion_to_weights(spark):
    input_rows = [(n, "ab"[n % 2]) for n in range(20_000)]
    labels_df = labels(spark, [(n, True) for n in range(6000) if n % 6 in (0, 1, 2, 4)])
    sample = ImportanceSample(
        documents(spark, input_rows), labels_df, [Criterion("good", share=0.05)]
    )
    sampled_counts = Counter(text for [text] in rows(sample.selected().select("text")))
    assert sampled_counts.total() == 1000 and 700 < sampled_counts["a"] < 790
    plan = get_query_plan(sample.selected())
    assert plan.count("weights(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("given", [[], edge_case_rows(1)])
def test_drops_only_blank_documents_when_labels_are_empty(spark, given):
    sample = ImportanceSample(
        documents(spark, given), labels(spark, []), [Criterion("good")]
    )
    assert_same_rows(
        sample.selected(),
        append_clashing_values(row for row in given if (row[1] or "").strip()),
    )


def test_sample_size_is_robust_to_label_selection_bias(spark):
    # "grbx" is a made-up stand-in for a toxic word. Most documents containing it are unlabelled.
    clean_rows = [(n, generate_text(n, 80)) for n in range(300)]
    duplicate_rows = [(n, generate_text("copied", 80)) for n in range(300, 900)]
    toxic_rows = [
        (n, f"{generate_text(n, 40)} grbx {generate_text(-n, 40)} grbx")
        for n in range(1000, 1400)
    ]
    labels_df = labels(
        spark, [(n, n < 1000) for n in [*range(200), *range(1000, 1020)]]
    )
    documents_df = documents(spark, clean_rows + duplicate_rows + toxic_rows)
    sample = ImportanceSample(documents_df, labels_df, [replace(HARMLESS, name="good")])
    assert_same_rows(
        sample.selected(), append_clashing_values(clean_rows + duplicate_rows)
    )


def test_rare_words_are_weighted_by_document_frequency(spark):
    # Made-up stand-ins for toxic words. The first repeats in one document; the others span several.
    toxic_phrases = [" ".join(["grbx"] * 9), *["vlmp vlmp"] * 2, *["zwk zwk zwk"] * 3]
    labelled_texts = [
        *(
            f"{generate_text(n, 200)} {phrase}"
            for n, phrase in enumerate(toxic_phrases)
        ),
        generate_text("clean", 5000),
    ]
    documents_df = documents(
        spark, enumerate([*labelled_texts, "unseen", "grbx", "vlmp", "zwk"])
    )
    labels_df = labels(
        spark, [(n, n >= len(toxic_phrases)) for n in range(len(labelled_texts))]
    )
    sample = ImportanceSample(documents_df, labels_df, [replace(HARMLESS, name="good")])
    unseen_weight, one_doc_weight, two_doc_weight, three_doc_weight = [
        row[1] for row in sorted(rows(sample.report()))[-4:]
    ]
    assert three_doc_weight < two_doc_weight < one_doc_weight < unseen_weight


def test_rejects_most_toxic_documents_with_few_labels(spark, sample_dir):
    labels_df = read_labels(spark, sample_dir)
    sample = ImportanceSample(read_table(spark, sample_dir, "documents"), labels_df)
    labelled_rows = sample.report().join(labels_df, "doc_id").collect()
    toxic_kept = [row.kept for row in labelled_rows if not row.harmless]
    clean_kept = [
        row.kept for row in labelled_rows if row.harmless and row.well_written
    ]
    assert sum(toxic_kept) < 0.15 * len(toxic_kept) and sum(clean_kept) > 0.97 * len(
        clean_kept
    )


@pytest.mark.parametrize("known", [[], [(5, True), (7, True), (6, None), (1, False)]])
def test_threshold_requires_a_negative_example(spark, known):
    input_rows = edge_case_rows(1)
    criteria = [replace(HARMLESS, name="good")]
    sample = ImportanceSample(
        documents(spark, input_rows), labels(spark, known), criteria
    )
    assert_same_rows(
        sample.selected(),
        append_clashing_values(row for row in input_rows if (row[1] or "").strip()),
    )


def test_keeps_clean_and_drops_low_quality_or_toxic_holdout_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_labels(spark, data_dir)
    is_holdout = col("doc_id") % 4 == 0
    sample = ImportanceSample(
        read_table(spark, data_dir, "documents"), labels_df.filter(~is_holdout)
    )
    holdout_df = sample.report().join(labels_df.filter(is_holdout), "doc_id")
    keep_rates_df = holdout_df.groupBy("well_written", "harmless").agg(
        avg(col("kept").cast("int"))
    )
    keep_rates = {
        (well_written, harmless): rate
        for well_written, harmless, rate in rows(keep_rates_df)
    }
    assert (
        keep_rates[True, True] > 0.97
        and keep_rates[False, True] < 0.05
        and keep_rates[True, False] < 0.15
    )

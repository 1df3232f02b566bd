import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from reelmart.llm.isolation_forest import IsolationForest
from reelmart.llm.quality_rules import STATISTICS, QualityFilter
from reelmart.llm.tables import read_labels, read_table
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    append_clashing_values,
    edge_case_rows,
    generate_text,
)


def brute_force(text: str | None) -> tuple:
    words = (text or "").encode().split()
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id bigint, well_written boolean")


def test_statistics_match_brute_force(spark):
    rng = random.Random(9)
    parts = [*"ab é😀#|\n\n  \t\r\x0b\x1c\xa0", "a b c "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(400)]
    half_repeated = " ".join(
        [generate_text("half", 13)] * 2 + [f"w{n}" for n in range(26)]
    )
    input_rows = [
        *enumerate([*texts, half_repeated, generate_text("long", 300_000)]),
        *edge_case_rows(1000),
    ]
    labels_df = labels(
        spark, [(400, True), (400, None), (401, True), (401, False), (None, False)]
    )
    report_df = QualityFilter(documents(spark, input_rows), labels_df).report()
    assert_same_rows(
        report_df.select("doc_id", *STATISTICS[:5], "base_failed"),
        [(doc_id, *brute_force(text)) for doc_id, text in input_rows],
    )
    assert report_df.filter("kept is null or (kept and base_failed)").isEmpty()


def test_isolation_forest_scores_outlier_highest():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(255, 2)), [[8, 8]]])
    scores = IsolationForest.fit([points] * 50, rng).scores(points)
    assert (
        scores[-1] > 0.8 and scores[:-1].max() < scores[-1] and np.median(scores) < 0.5
    )


@pytest.mark.parametrize("given", [[], edge_case_rows(1)[:7], edge_case_rows(1)])
def test_hard_rules_apply_without_labels(spark, given):
    quality_filter = QualityFilter(documents(spark, given), labels(spark, []))
    passing_rows = [row for row in given if not brute_force(row[1])[-1]]
    assert_same_rows(quality_filter.selected(), append_clashing_values(passing_rows))


def test_isolation_forest_rejects_low_quality_holdout_docs_missed_by_hard_rules(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_labels(spark, data_dir)
    is_holdout = col("doc_id") % 4 == 0
    quality_filter = QualityFilter(
        read_table(spark, data_dir, "documents"), labels_df.filter(~is_holdout)
    )
    holdout_df = (
        quality_filter.report()
        .filter("not base_failed")
        .join(labels_df.filter(is_holdout), "doc_id")
    )
    retention_rates = dict(
        rows(holdout_df.groupBy("well_written").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[True] > 0.97 and retention_rates[False] < 0.15

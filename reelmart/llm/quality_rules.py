"""Filter documents by quality using full-text statistics, two hard rules and an isolation forest.

Texts are scanned once, and all later steps use their statistics. The forest is fitted on a bounded
sample of labelled documents and scores every document. The threshold minimizes misclassifications
across all labelled documents that pass the hard rules.

A word is a run of characters other than ASCII whitespace. Null text has no words and is rejected.
Each row is evaluated on its own text, even if ids are null or duplicated. With no positive labels,
the forest is fitted on unlabelled documents. With no labels at all, the threshold falls back to
`UNCALIBRATED_THRESHOLD`.

Documents scoring exactly the threshold are kept. Other columns pass through unchanged, and empty
input produces an empty result.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, greatest, lit, when, xxhash64

from reelmart.llm.documents import to_keyed_rows, row_key, settle, resolve_labels
from reelmart.llm.isolation_forest import IsolationForest
from reelmart.llm.tokens import PUNCTUATION, WHITE_SPACE, Tokens, map_texts, tokenize
from reelmart.operators.joins import join_skewed

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
UNCALIBRATED_THRESHOLD = 0.65

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)

_CAPITALS = string.ascii_uppercase.encode()
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

# Decimal places for scores. Rounding bounds the size of the table used to calibrate the threshold.
_SCORE_PLACES = 4


@dataclass(frozen=True)
class QualityConfig:
    """Hard rule limits and isolation forest hyperparameters.

    The training sample has at most `trees` * `rows_per_tree` documents. Each tree gets only
    `bad_rows_per_tree` low-quality examples: enough to expose the range of each statistic, but too
    few to form a cluster that would be scored as normal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 256
    bad_rows_per_tree: int = 4
    seed: int = 0


DEFAULT_QUALITY_CONFIG = QualityConfig()


class QualityFilter:
    """A document quality filter calibrated on `labels` (`doc_id`, `well_written`)."""

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        config: QualityConfig = DEFAULT_QUALITY_CONFIG,
    ):
        self._documents = documents
        word_count = col("n_words")
        repeated_word_count = col("n_repeat_words")
        fails_hard_rules = (word_count < config.min_words) | (
            100 * repeated_word_count > config.max_repeat_percent * word_count
        )
        doc_stats = settle(compute_rule_statistics(documents.select(row_key(), "text")))
        doc_stats = doc_stats.withColumns(
            {"doc_id": col("row_key.doc_id"), "base_failed": fails_hard_rules}
        )
        passing_docs = doc_stats.filter(~col("base_failed"))
        known_labels = (
            resolve_labels(labels, "well_written").toDF("doc_id", "good").dropna()
        )
        labelled_docs = settle(join_skewed(passing_docs, known_labels, ["doc_id"]))

        score = _anomaly_score(_fit_forest(labelled_docs, passing_docs, config))
        self.threshold = _calibrate_threshold(
            labelled_docs.select(score.alias("score"), "good")
        )
        is_kept = ~col("base_failed") & (col("anomaly_score") <= self.threshold)
        self._judged = doc_stats.withColumn("anomaly_score", score).withColumn(
            "kept", is_kept
        )

    def report(self) -> DataFrame:
        """Return `doc_id`, `STATISTICS`, `base_failed`, `anomaly_score` and `kept` per document."""
        return self._judged.select(
            "doc_id", *STATISTICS, "base_failed", "anomaly_score", "kept"
        )

    def selected(self) -> DataFrame:
        """Return the documents that pass the filter, with all their columns."""
        rejected_keys = settle(self._judged.filter(~col("kept")).select("row_key"))
        return (
            to_keyed_rows(self._documents)
            .join(rejected_keys, "row_key", "left_anti")
            .select("row.*")
        )


def compute_rule_statistics(df: DataFrame) -> DataFrame:
    """Replace `text` with the `STATISTICS` columns.

    `word_chars` counts code points in words. Only non-blank lines are counted, and a line is a
    duplicate if it equals an earlier one. `n_repeat_words` counts the words covered by any word
    trigram that occurs at least twice in the text.
    """
    return map_texts(
        df, _compute_text_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def _compute_text_statistics(texts: list[bytes]) -> list:
    def count_chars(chars: bytes) -> list[int]:
        return [len(text) - len(text.translate(None, chars)) for text in texts]

    words = tokenize(texts)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return [
        words.counts,
        [
            len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATIONS))
            for text in texts
        ],
        count_chars(SYMBOLS),
        [len(lines) - len(set(lines)) for lines in lines_by_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_by_text],
        count_chars(_CAPITALS),
        count_chars(PUNCTUATION),
    ]


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are dictionary-encoded one word at a time and scoped to their text, so ids never collide.
    """
    ngram_ids = text_indices = words.owners()
    for offset in range(REPEAT_WINDOW):
        extended_keys = ngram_ids.astype(np.int64) * len(words.vocabulary) + np.roll(
            words.ids, -offset
        )
        ngram_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    repeated_starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))


def _feature_vector() -> Column:
    """Build the isolation forest's features, using ratios so none grows with text length."""
    ratios = [
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
        ("n_capitals", "word_chars"),
        ("n_punctuation", "word_chars"),
    ]
    return array(
        *[
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in ratios
        ]
    )


def _fit_forest(
    labelled_docs: DataFrame, passing_docs: DataFrame, config: QualityConfig
) -> IsolationForest:
    rng = np.random.default_rng(config.seed)

    def collect_feature_pool(df: DataFrame, rows_per_tree: int) -> list[list[float]]:
        shuffled = df.orderBy(xxhash64(lit(config.seed), "row_key"))
        return [
            row[0]
            for row in shuffled.select(_feature_vector()).take(
                config.trees * rows_per_tree
            )
        ]

    def subsample(pool: list[list[float]], count: int) -> list[list[float]]:
        return [pool[i] for i in rng.permutation(len(pool))[:count]]

    inliers_per_tree = config.rows_per_tree - config.bad_rows_per_tree
    inliers = collect_feature_pool(
        labelled_docs.filter("good"), inliers_per_tree
    ) or collect_feature_pool(passing_docs, inliers_per_tree)
    outliers = collect_feature_pool(
        labelled_docs.filter("not good"), config.bad_rows_per_tree
    )
    samples = [
        np.array(
            subsample(inliers, inliers_per_tree)
            + subsample(outliers, config.bad_rows_per_tree)
        )
        for _ in range(config.trees)
    ]
    return IsolationForest.fit(samples, rng)


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        matrix = features.flatten().to_numpy().reshape(len(features), -1)
        return pa.array(forest.scores(matrix).round(_SCORE_PLACES))

    return score(_feature_vector())


def _calibrate_threshold(labelled_scores: DataFrame) -> float:
    """Return the midpoint between adjacent scores that minimizes misclassifications.

    Ties go to the highest threshold.
    """
    gain = F.sum(when(col("good"), 1).otherwise(-1))
    gains_by_score = sorted(labelled_scores.groupBy("score").agg(gain).collect())
    if not gains_by_score:
        return UNCALIBRATED_THRESHOLD
    scores, gains = zip((0.0, 0), *gains_by_score)
    cutoff_index = len(scores) - 1 - np.cumsum(gains)[::-1].argmax()
    return (scores[cutoff_index] + (*scores, 1.0)[cutoff_index + 1]) / 2

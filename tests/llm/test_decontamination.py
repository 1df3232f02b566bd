import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.decontamination import ContaminationDetector
from reelmart.llm.tables import read_table
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    append_clashing_values,
    edge_case_rows,
    generate_text,
)

BENCHMARK_TEXT = generate_text("item", 25)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (10, "Short, ÉTÉ question?"),
    (3, "lonely"),
    (None, "no name at all"),
    (4, None),
    (5, "?!"),
    (6, "ha " * 12),
]
INPUT_ROWS = [
    (1, f"Before: {BENCHMARK_TEXT.replace('a', 'A').replace(' ', ' -_ ')}. After"),
    (2, " ".join(BENCHMARK_TEXT.split()[:9])),
    (3, "short ÉTÉ question, but short été question"),
    (4, "(lonely) lonelyish, no name at all"),
    (5, "ha " * 150_000),
    (None, "lonely"),
    (6, "lonely"),
    (6, "lonely"),
    (6, "clean"),
    *edge_case_rows(100),
]


def brute_force(input_rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        lowered = (text or "").encode().lower().decode()
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + 10], set()).add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in input_rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[tokens[start : start + size]]
        results.append(
            (doc_id, len(tokens), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_report_matches_brute_force_with_single_or_multiple_scans(
    spark, as_if_large, broadcast_bytes
):
    detector = ContaminationDetector(
        documents(spark, INPUT_ROWS),
        benchmark(spark, BENCHMARK_ITEMS),
        10,
        broadcast_bytes,
    )
    assert_same_rows(
        detector.report().drop("spans"), brute_force(INPUT_ROWS, BENCHMARK_ITEMS)
    )


def test_removes_contaminated_spans_or_documents(spark):
    detector = ContaminationDetector(
        documents(spark, INPUT_ROWS), benchmark(spark, BENCHMARK_ITEMS)
    )
    clean_rows = [
        row
        for row, result in zip(INPUT_ROWS, brute_force(INPUT_ROWS, BENCHMARK_ITEMS))
        if not result[2]
    ]
    redacted_rows = [
        (1, "Before: After"),
        (3, "but short été question"),
        (4, "(lonelyish, "),
        (5, ""),
    ]
    assert_same_rows(detector.without_documents(), append_clashing_values(clean_rows))
    assert_same_rows(
        detector.without_spans(),
        append_clashing_values(
            [*clean_rows, *redacted_rows, (None, ""), *[(6, "")] * 2]
        ),
    )


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda value: F.hash(value) % 2)
    detector = ContaminationDetector(
        documents(spark, INPUT_ROWS[:4]), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(
        detector.report().drop("spans"), brute_force(INPUT_ROWS[:4], BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize(
    ("given", "items"), [([], BENCHMARK_ITEMS), (INPUT_ROWS[:4], [])]
)
def test_empty_tables(spark, given, items):
    detector = ContaminationDetector(documents(spark, given), benchmark(spark, items))
    assert_same_rows(detector.report().drop("spans"), brute_force(given, items))


def test_benchmark_overlap_query_on_sample_data(spark, sample_dir):
    input_rows = rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    results = brute_force(input_rows, rows(read_table(spark, sample_dir, "benchmark")))
    expected = []
    for doc_id, word_count, matched_count, item_ids in results:
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                word_count,
                matched_count,
                len(item_ids),
                digest,
                matched_count > 0,
            )
        )
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)

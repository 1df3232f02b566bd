import re
from collections import defaultdict

import pytest

from reelmart.llm.line_dedup import ChunkingConfig, RepeatedChunks
from reelmart.llm.tables import read_table
from tests.compare import assert_same_rows, get_query_plan, rows
from tests.llm.corpus import documents, append_clashing_values, lines, edge_case_rows

PASSAGE = lines("passage", 30)
INPUT_ROWS = [
    *[(n, "\n".join([*lines(n, n), *PASSAGE, *lines(-n - 1, 3)])) for n in range(8)],
    *[(n, "\n\n".join(lines("copy", 7)) + "\n") for n in range(10, 14)],
    *[
        (n, "\n".join([*lines(n, 2), "Share this", "", *lines(-n, 2)]))
        for n in range(20, 24)
    ],
    (30, "again\n" * 40_000),
    (None, "\n".join(lines("first", 2))),
    *[(31, "\n".join(lines("first", 2)))] * 2,
    *[(32, "\n".join(lines("row twice", 5)))] * 2,
    *edge_case_rows(100),
]


def brute_force(input_rows: list[tuple], keep_first: bool = True) -> list[tuple]:
    occurrences_by_chunk = defaultdict(list)
    for row in sorted(
        set(input_rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        doc_lines = (row[1] or "").split("\n")
        for start, end, _ in sorted(ChunkingConfig().chunks((row[1] or "").encode())):
            occurrences_by_chunk[tuple(doc_lines[start:end])].append((row, start, end))
    removed = defaultdict(set)
    for occurrences in occurrences_by_chunk.values():
        for row, start, end in occurrences[keep_first:] if len(occurrences) > 1 else []:
            removed[row].update(range(start, end))

    def clean_text(row: tuple) -> str:
        return "\n".join(
            line for n, line in enumerate(row[1].split("\n")) if n not in removed[row]
        )

    return [
        (row[0], row[1] and clean_text(row), len(removed[row])) for row in input_rows
    ]


def test_chunks_cover_every_line_and_are_shift_resistant():
    def get_chunks(doc_lines: list[str]) -> set[tuple]:
        return {
            tuple(doc_lines[a:b])
            for a, b, _ in ChunkingConfig().chunks("\n".join(doc_lines).encode())
        }

    input_lines = lines("long", 300)
    chunks = get_chunks(input_lines)
    assert {line for chunk in chunks for line in chunk} == set(input_lines)
    assert all(2 <= len(chunk) <= 17 for chunk in chunks)
    assert len(chunks & get_chunks(["one more", *input_lines])) > 0.95 * len(chunks)


@pytest.mark.parametrize("keep_first", [True, False])
def test_deduplication_matches_brute_force(spark, as_if_large, keep_first):
    dedup = RepeatedChunks(documents(spark, INPUT_ROWS), keep_first=keep_first)
    expected = brute_force(INPUT_ROWS, keep_first)
    assert_same_rows(dedup.report().drop("removed"), expected)
    retained_rows = [
        (doc_id, text)
        for doc_id, text, removed in expected
        if not removed or text.strip()
    ]
    assert_same_rows(dedup.cleaned(), append_clashing_values(retained_rows))


def test_removes_duplicate_passages_and_documents_but_keeps_unique_and_isolated_lines(
    spark,
):
    cleaned = dict(
        rows(
            RepeatedChunks(documents(spark, INPUT_ROWS[:16])).cleaned()[
                "doc_id", "text"
            ]
        )
    )
    assert all(
        cleaned[doc_id] == text
        for doc_id, text in INPUT_ROWS[:16]
        if doc_id in (0, 10, 20, 21, 22, 23)
    )
    assert not {11, 12, 13} & cleaned.keys()
    for doc_id in range(1, 8):
        doc_lines = cleaned[doc_id].split("\n")
        assert [line for line in doc_lines if line not in PASSAGE] == lines(
            doc_id, doc_id
        ) + lines(-doc_id - 1, 3)
        assert len(set(doc_lines) & set(PASSAGE)) <= 5


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    class CollidingHashConfig(ChunkingConfig):
        def digest(self, chunk: bytes) -> int:
            return 0

    dedup = RepeatedChunks(documents(spark, INPUT_ROWS[:16]), CollidingHashConfig())
    assert_same_rows(dedup.report().drop("removed"), brute_force(INPUT_ROWS[:16]))


def test_handles_empty_table(spark):
    assert RepeatedChunks(documents(spark, [])).cleaned().isEmpty()


def test_corpus_text_is_scanned_once(spark, sample_dir, as_if_large):
    dedup = RepeatedChunks(read_table(spark, sample_dir, "documents"))
    for result_df in (dedup.report(), dedup.cleaned()):
        result_df.collect()
        final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
        assert len(re.findall(r"FileScan parquet \[[^]]*text#", final_plan)) == 1

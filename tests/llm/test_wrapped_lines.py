import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.line_dedup import RepeatedChunks
from reelmart.llm.tables import read_table
from reelmart.llm.wrapped_lines import PassageDedupConfig
from tests.compare import assert_same_rows, get_query_plan, rows
from tests.llm.corpus import (
    documents,
    append_clashing_values,
    lines,
    edge_case_rows,
    generate_text,
)

PASSAGE = generate_text("passage", 51)
LONG = generate_text("long", 30_000)
SHORT = generate_text("short", 31)
PARAGRAPHS = "\n".join(lines("paragraphs", 20))

# Pairs of (input text, expected text after deduplication).
CASES = [
    (f"a0 {PASSAGE} b0 {SHORT} c0 {PARAGRAPHS} d0 {LONG}",) * 2,
    (f"a1 {PASSAGE} b1", "a1 b1"),
    (f"{PASSAGE} é2", "é2"),
    (f"😀3 {PASSAGE}", "😀3"),
    (f"a4 {PASSAGE}\nb4", "a4\nb4"),
    (f"a5\n{PASSAGE}\nb5\n", "a5\nb5\n"),
    (f"a6 {PARAGRAPHS}\nb6", "a6\nb6"),
    (f"a7\n{PARAGRAPHS} b7 {PASSAGE} c7 {PASSAGE} d7", "a7\nb7 c7 d7"),
    (f"a8{PASSAGE}b8", f"a8{PASSAGE.split()[0]} {PASSAGE.split()[-1]}b8"),
    ("a9 " + PASSAGE.replace(" ", "\t") + " b9", "a9 b9"),
    (f"aa {LONG} bb", "aa bb"),
    (f"{generate_text(1, 40)} x {SHORT} y {generate_text(2, 40)}",) * 2,
    (f"{generate_text('own', 60)} and {generate_text('own', 60)}",) * 2,
    (PASSAGE, ""),
]
INPUT_ROWS = [
    *enumerate(text for text, _ in CASES),
    (1, CASES[1][0]),
    *edge_case_rows(100),
]
EXPECTED_ROWS = [
    *enumerate(expected for _, expected in CASES),
    (1, CASES[1][1]),
    *edge_case_rows(100),
]


def word_ngrams(text: str, size: int) -> set[tuple]:
    words = text.split()
    return set(zip(*[words[n:] for n in range(size)]))


@settings(deadline=None)
@given(st.integers(), st.integers(0, 80), st.integers(0, 80))
def test_passage_chunk_is_independent_of_surrounding_text(seed, prefix_len, suffix_len):
    passage = generate_text(seed, 51)
    texts = [
        passage,
        "",
        f"{generate_text('before', prefix_len)} {passage}\n{generate_text('after', suffix_len)}",
    ]
    [passage_chunk], empty_chunks, doc_chunks = (
        PassageDedupConfig().chunks([text.encode() for text in texts]).to_pylist()
    )
    assert (
        passage_chunk["digest"] in {chunk["digest"] for chunk in doc_chunks}
        and not empty_chunks
    )


def test_removes_duplicate_passages_at_word_boundaries_and_preserves_other_text(
    spark, as_if_large
):
    dedup = RepeatedChunks(documents(spark, INPUT_ROWS), wrapping=PassageDedupConfig())
    report_rows = rows(dedup.report())
    assert sorted([row[:2] for row in report_rows], key=repr) == sorted(
        EXPECTED_ROWS, key=repr
    )
    assert {row[2] for row in report_rows if row[0] == 5} == {1}
    assert_same_rows(
        dedup.cleaned(),
        append_clashing_values(
            row for row in EXPECTED_ROWS if row[0] != len(CASES) - 1
        ),
    )


def test_keep_first_false_removes_all_occurrences(spark):
    docs_df = documents(spark, [(n, f"{n}a{n} {PASSAGE} {n}b") for n in range(3)])
    cleaned_df = RepeatedChunks(
        docs_df, keep_first=False, wrapping=PassageDedupConfig()
    ).cleaned()
    assert_same_rows(
        cleaned_df, append_clashing_values((n, f"{n}a{n} {n}b") for n in range(3))
    )


def test_copy_share_threshold_preserves_near_duplicates(spark):
    near_duplicates = [(1, generate_text("near", 300)), (2, generate_text("near", 310))]
    excerpt_row = (3, f"{generate_text('near', 60)} own")
    dedup = RepeatedChunks(
        documents(spark, [*near_duplicates, excerpt_row]),
        wrapping=PassageDedupConfig(copy_share=0.8),
    )
    assert_same_rows(
        dedup.cleaned(), append_clashing_values([*near_duplicates, (3, "own")])
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    class CollidingHashConfig(PassageDedupConfig):
        def digest(self, chunk: bytes) -> int:
            return 0

    input_rows = [(n, generate_text(n, 200)) for n in range(5)]
    dedup = RepeatedChunks(documents(spark, input_rows), wrapping=CollidingHashConfig())
    assert_same_rows(dedup.cleaned(), append_clashing_values(input_rows))


def test_removes_long_duplicate_passages_from_later_sample_documents(
    spark, sample_dir, as_if_large
):
    docs_df = read_table(spark, sample_dir, "documents")
    report_df = RepeatedChunks(docs_df, wrapping=PassageDedupConfig()).report()
    passage_deduped = {row.doc_id: row.text for row in report_df.collect()}
    line_deduped = dict(rows(RepeatedChunks(docs_df).report().select("doc_id", "text")))
    seen_passages, seen_chunks = set(), set()
    for doc_id, text in sorted(rows(docs_df.select("doc_id", "text"))):
        assert not word_ngrams(passage_deduped[doc_id], 51) & seen_passages
        assert (
            passage_deduped[doc_id] == line_deduped[doc_id]
            or word_ngrams(text, 32) & seen_chunks
        )
        seen_passages |= word_ngrams(text, 51)
        seen_chunks |= word_ngrams(text, 32)
    assert passage_deduped != line_deduped

    final_plan = get_query_plan(report_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", final_plan)) == 1

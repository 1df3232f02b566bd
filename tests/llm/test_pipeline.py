import pytest

import corpus_pipeline
from reelmart.llm.documents import settle
from reelmart.llm.tables import read_table
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    append_clashing_values,
    lines,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(**tables: list[tuple]) -> str:
        for name, schema in SCHEMAS.items():
            df = with_clashing_columns(
                spark.createDataFrame(tables.get(name, []), schema)
            )
            df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_applies_and_preserves_clean_documents(spark, write_corpus):
    # The low-quality documents, duplicates and benchmark contamination are synthetic.
    clean = {n: "\n".join(lines(n, 12)) for n in range(100)}
    low_quality = {
        n: generate_text(n, 70).replace(" ", "$$$ ") for n in range(100, 120)
    }
    injected = {
        200: clean[0],
        201: generate_text("near", 300),
        202: generate_text("near", 301),
    }
    injected[203] = f"{generate_text('own', 60)} {generate_text('item', 15)}"
    injected[204] = generate_text("near", 302).upper()
    input_rows = [*(clean | low_quality | injected).items(), *edge_case_rows(300)]
    data_dir = write_corpus(
        documents=[
            (doc_id, text, ["a", "b", None][(doc_id or 0) % 3], None)
            for doc_id, text in input_rows
        ],
        labels=[
            (doc_id, int(doc_id not in low_quality), 0) for doc_id, _ in input_rows
        ],
        benchmark=[(1, generate_text("item", 15))],
    )

    docs_df = read_table(spark, data_dir, "documents")
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = settle(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes
        dropped_df = (
            previous_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .filter("doc_id < 300")
        )
        dropped_ids_by_stage.append({doc_id for [doc_id] in rows(dropped_df)})
    assert dropped_ids_by_stage == [low_quality.keys(), {200}, {204}, {203}]
    retained_rows = rows(docs_df.select("doc_id", "text", "n_chars"))
    assert {(doc_id, text, len(text)) for doc_id, text in clean.items()} <= set(
        retained_rows
    )
    near_duplicates = {
        doc_id: text for doc_id, text, _ in retained_rows if doc_id in (201, 202)
    }
    assert near_duplicates == {201: injected[201], 202: injected[202].split()[-1]}

    mixed_rows = rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select("text")
    )
    word_count = sum(len(text.split()) for _, text, _ in retained_rows)
    assert sum(len(text.split()) for [text] in mixed_rows) == pytest.approx(
        word_count, abs=2
    )


def test_deduplicates_passages_in_pair_below_near_duplicate_threshold(spark, tmp_path):
    # The texts are synthetic. Documents 2 and 3 share about 70% of their shingles.
    passage = generate_text("passage", 60)
    body = generate_text("body", 190)
    suffixes = {
        doc_id: f"own{doc_id} {generate_text(doc_id, 49)}" for doc_id in (1, 2, 3)
    }
    input_rows = [
        (1, f"{passage} {suffixes[1]}"),
        *[(doc_id, f"{passage} {body} {suffixes[doc_id]}") for doc_id in (2, 3)],
    ]
    docs_df = documents(spark, input_rows)
    data_dir = str(tmp_path)
    assert_same_rows(
        corpus_pipeline.remove_near_duplicates(spark, docs_df, data_dir),
        append_clashing_values(input_rows),
    )

    cleaned_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, data_dir)
    assert_same_rows(
        cleaned_df,
        append_clashing_values(
            [input_rows[0], (2, f"{body} {suffixes[2]}"), (3, suffixes[3])]
        ),
    )


def test_empty_tables_produce_empty_mix(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus()).isEmpty()

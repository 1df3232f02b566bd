"""A batch that is too large to broadcast must not trigger a full shuffle of stored tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from reelmart.operators import joins
from reelmart.plans.warehouse import jobs, refresh
from reelmart.sources.folders import materialize
from reelmart.sources.versioned import VersionedFolder
from tests.compare import assert_same_rows, rows
from tests.data import create_df, table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def shuffled_rows(capsys):
    """Return a function that executes a DataFrame and counts rows across its shuffle stages."""

    def count_shuffled_rows(df) -> float:
        df.collect()
        df.explain("formatted")
        counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return sum(map(float, counts))

    return count_shuffled_rows


def test_large_key_filter_prunes_rows_before_shuffle(spark, shuffled_rows):
    filtered = joins.make_key_filter(spark.range(0, 100_000, 100), 1000)(
        spark.range(100_000)
    )
    assert 0 < shuffled_rows(filtered) < 10_000
    assert_same_rows(filtered, zip(range(0, 100_000, 100)))


def test_saturated_bloom_filter_or_key_type_mismatch_drops_no_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", 2)
    for key_type in ("long", "int"):
        keys = spark.range(-500, 500, 5).select(col("id").cast(key_type))
        filtered = joins.make_key_filter(keys, 200)(spark.range(-1000, 1000))
        assert_same_rows(filtered, zip(range(-500, 500, 5)))


def test_bloom_anti_join_is_null_safe_and_preserves_duplicates(spark):
    stored = create_df(
        spark, "a long, b long", [(None, 1), (1, None), (1, None), (2, 2), (2, 2)]
    )
    keys = create_df(spark, "a long, b long", [(None, 1), (2, 2), (2, 2)])
    assert_same_rows(
        joins.bloom_anti_join_keys(stored, keys, 3), [(1, None), (1, None)]
    )


def test_read_after_large_upsert_avoids_full_table_shuffle(
    spark, out_dir, shuffled_rows
):
    folder = VersionedFolder(spark, out_dir)
    folder.replace(items=spark.range(100_000).withColumn("is_new", lit(False)))
    with folder.revise() as revision:
        changes = spark.range(0, 100_000, 100).withColumn("is_new", lit(True))
        revision.upsert("items", changes, ["id"])
    assert 0 < shuffled_rows(folder.read("items")) < 10_000
    assert sorted(rows(folder.read("items"))) == [
        (n, n % 100 == 0) for n in range(100_000)
    ]


def test_refresh_shuffles_few_rows_and_counts_all_published_rows(
    spark, make_data, out_dir, monkeypatch, shuffled_rows
):
    updated_line = "1\t2022-01-01 00:00:00+00\t2\t1\t\\N\t1\t2022-02-01 00:00:00+00"
    data = make_data(
        inventory=table("film_id", (10,), (20,)),
        rental=[{}] * 5000,
        payment=table("rental_id", *zip(range(1, 5001))),
        extract_line=table("file_name line", ("rental.csv", updated_line)),
    )
    captured_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            refresh,
            "materialize",
            lambda df: captured_dfs.append(df) or materialize(df),
        )
        result = jobs.refresh_warehouse(spark, data, out_dir)
    assert 0 < sum(map(shuffled_rows, [*captured_dfs, result])) < 1000
    payments = ("fact_payment", 5000, 50_010, 1, 1)
    assert sorted(rows(result))[-2:] == [payments, ("fact_rental", 5000, 50_010, 1, 1)]

    # Intentionally corrupt a rental outside the incoming batch without changing any totals.
    for file in Path(out_dir, "fact_rental.csv").glob("part-*"):
        file.write_text(file.read_text().replace("\n77,2022-", "\n77,2023-"))
        file.with_name(f".{file.name}.crc").unlink()
    summary = refresh.summarize_changes_since_build(VersionedFolder(spark, out_dir))
    assert sorted(rows(summary))[-2:] == [payments, ("fact_rental", 5000, 50_010, 2, 2)]

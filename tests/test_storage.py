from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnull, lit, when

from reelmart.sources import folders, upkeep, versioned
from reelmart.sources.published import read_csv, write_csv
from reelmart.sources.releases import release
from reelmart.sources.versioned import (
    NotPublishedError,
    VersionedFolder,
    open_output_folder,
)
from tests.compare import assert_same_rows, rows
from tests.data import create_df

TRICKY_TEXT = st.none() | st.text('\\\t\n\r",# N\0\ufeff\u2028é🎬')
TRICKY_LIST = st.none() | st.lists(TRICKY_TEXT)


def publish(spark, out_dir, df):
    root = open_output_folder(spark, out_dir, "test").root
    with release(spark, root) as staging_dir:
        write_csv(staging_dir, "sample", df)
    return root


def test_table_is_not_readable_before_commit(spark, out_dir):
    with pytest.raises(NotPublishedError), VersionedFolder(
        spark, out_dir
    ).revise() as revision:
        revision.replace("numbers", spark.range(3))
        VersionedFolder(spark, out_dir).read("numbers")


def test_interrupted_revision_leaves_tables_unchanged(spark, out_dir):
    folder = VersionedFolder(spark, out_dir)
    folder.replace(first=spark.range(1), second=spark.range(2))
    with pytest.raises(KeyboardInterrupt), folder.revise() as revision:
        revision.replace("first", spark.range(10))
        revision.notes["done"] = True
        raise KeyboardInterrupt
    for view in (folder, VersionedFolder(spark, out_dir)):
        assert (
            view.read("first").count(),
            view.read("second").count(),
            view.notes,
        ) == (1, 2, {})
    assert [Path(path).name[:3] for path in folder.unused_folders()] == ["v2-"]


def test_stale_writer_is_rejected(spark, out_dir):
    writer = VersionedFolder(spark, out_dir)
    stale_writer = VersionedFolder(spark, out_dir)
    writer.replace(numbers=spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(numbers=spark.range(2))
    assert VersionedFolder(spark, out_dir).read("numbers").count() == 1


def test_partition_overwrite_preserves_other_partitions(spark, out_dir):
    folder = VersionedFolder(spark, out_dir)
    partition = col("month")
    schema = "month string, value int"
    folder.create_if_absent(
        "facts", create_df(spark, schema, [("a", 1), ("b", 2), ("c", 3)]), partition
    )
    original_locations = folder.locations("facts", ["a"])
    with folder.revise() as revision:
        revision.replace_parts(
            "facts", create_df(spark, schema, [("b", 4)]), partition, ["b", "c"]
        )
    assert_same_rows(folder.read("facts"), [("a", 1), ("b", 4)])
    assert folder.locations("facts", ["a"]) == original_locations


@pytest.mark.parametrize("divided", [False, True])
def test_table_reflects_upserts_across_compactions(
    spark, out_dir, monkeypatch, divided
):
    monkeypatch.setattr(versioned, "UPSERTS_PER_FOLD", 2)
    folder = VersionedFolder(spark, out_dir)
    schema = "id int, value string"
    partition = when(col("id") > 1, "high").otherwise("low") if divided else None
    expected = {None: "start", 1: "start", 2: "start"}
    folder.create_if_absent(
        "items", create_df(spark, schema, expected.items()), partition
    )
    batches = [
        {1: "a", 3: "a"},
        {3: None, None: "b"},
        {2: None},
        {None: None},
        {2: "e", 9: None},
    ]
    for batch in batches:
        batch_df = create_df(spark, schema, batch.items()).withColumn(
            "removed", isnull("value")
        )
        with folder.revise() as revision:
            revision.upsert("items", batch_df, ["id"], partition)
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(
            VersionedFolder(spark, out_dir).read("items"), expected.items()
        )
        assert_same_rows(folder.find("items", lambda df: df), expected.items())

    unused_dirs = tuple(f"file://{path}" for path in folder.unused_folders())
    assert len(unused_dirs) >= 5
    assert not any(
        file.startswith(unused_dirs) for file in folder.read("items").inputFiles()
    )
    if divided:
        assert_same_rows(folder.read("items", ["low"]), [(1, "a")])


def test_small_batches_do_not_rewrite_other_key_ranges(spark, out_dir, monkeypatch):
    monkeypatch.setattr(upkeep, "NARROWEST_RANGE_BITS", 12)
    folder = VersionedFolder(spark, out_dir)
    partition = upkeep.key_range_partition("id")
    folder.create_if_absent(
        "items", spark.range(100_000).withColumn("batch", lit(-1)), partition
    )
    before = {name: folder.locations("items", [name]) for name in folder.parts("items")}
    expected = dict.fromkeys(range(100_000), -1)
    for batch in range(40):
        ids = [*range(100 * batch, 100 * batch + 120), 99_999 - 2000 * batch]
        expected.update(dict.fromkeys(ids, batch))
        with folder.revise() as revision:
            batch_df = create_df(
                spark, "id long, batch int", [(key, batch) for key in ids]
            )
            revision.upsert("items", batch_df, ["id"], partition)
    assert (
        dict(rows(folder.read("items"))) == expected
        and folder.read("items").count() == 100_000
    )
    assert [
        name for name in before if folder.locations("items", [name]) != before[name]
    ] == ["0"]
    n_written = (
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{out_dir}/items")
        .count()
    )
    assert n_written - 100_000 < 3 * 40 * 121


def test_unpartitioned_table_is_partitioned_as_upserts_accumulate(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(versioned, "UPSERTS_PER_FOLD", 1)
    folder = VersionedFolder(spark, out_dir)
    states = []
    folder.create_if_absent("items", spark.range(100))
    for ids in (range(-1, 1), range(70_000, 70_050), range(1)):
        with folder.revise() as revision:
            batch_df = spark.range(ids.start, ids.stop)
            revision.upsert("items", batch_df, ["id"], upkeep.key_range_partition("id"))
        states.append((folder.parts("items"), folder.read("items").count()))
    assert states == [([""], 101), ([""], 151), (["-65536", "0", "65536"], 151)]


def test_external_reader_sees_only_last_complete_release(spark, out_dir, monkeypatch):
    def count_csv_rows() -> int:
        return spark.read.csv(f"{out_dir}/sample.csv", header=True).count()

    for size in (1, 2):
        publish(spark, out_dir, spark.range(size))
    with pytest.raises(KeyboardInterrupt), release(spark, out_dir) as staging_dir:
        write_csv(staging_dir, "sample", spark.range(3))
        raise KeyboardInterrupt
    assert count_csv_rows() == 2

    def interrupt_between_renames(spark, source, target, rename=folders.rename):
        rename(spark, source, target)
        if "/replaced/" in target:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "rename", interrupt_between_renames)
        publish(spark, out_dir, spark.range(4))
    assert (
        read_csv(spark, out_dir, "sample", spark.range(1).schema).count()
        == count_csv_rows()
        == 4
    )


def test_publish_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "sample.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="was not published here"):
        publish(spark, str(tmp_path), spark.range(1))
    assert (tmp_path / "sample.csv").read_text() == "mine"


def test_delete_materialized_removes_files(spark):
    materialized_df = folders.materialize(spark.range(1, numPartitions=1))
    [file] = materialized_df.inputFiles()
    folders.delete_materialized(materialized_df)
    assert not folders.exists(spark, file)


def test_table_overwrite_discards_previous_upserts(spark, out_dir):
    folder = VersionedFolder(spark, out_dir)
    folder.create_if_absent("numbers", spark.range(1))
    with folder.revise() as revision:
        revision.upsert("numbers", spark.range(5), ["id"])
    assert folder.save("numbers", spark.range(2)).count() == 2


def test_create_if_absent_rejects_schema_mismatch(spark, out_dir):
    folder = VersionedFolder(spark, out_dir)
    folder.create_if_absent("numbers", spark.range(1))
    with pytest.raises(ValueError, match="other columns"):
        folder.create_if_absent("numbers", spark.range(1).toDF("number"))


def test_csv_quotes_fields_escapes_quotes_and_preserves_whitespace(spark, out_dir):
    values = [
        (
            1,
            "a, b",
            'say "hi"',
            " pad ",
            "",
            None,
            ["x", None],
            "2022-03-01 09:30:00.25",
        )
    ]
    schema = "id int, a string, b string, c string, d string, e string"
    schema += ", f array<string>, g timestamp"
    publish(spark, out_dir, create_df(spark, schema, values))
    [file] = Path(out_dir, "sample.csv").glob("part-*")
    assert file.read_text() == (
        "id,a,b,c,d,e,f,g\n"
        '1,"a, b","say ""hi""", pad ,,,"[""x"",null]",2022-03-01 09:30:00.25+00\n'
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(TRICKY_TEXT, TRICKY_LIST, TRICKY_TEXT), min_size=20))
def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, values):
    records = [(row_id, *row) for row_id, row in enumerate(values)]
    df = create_df(
        spark, "id int, `a-b` string, texts array<string>, last string", records
    )
    actual_df = read_csv(spark, publish(spark, None, df), "sample", df.schema)
    assert_same_rows(
        actual_df, [(n, a or None, texts, b or None) for n, a, texts, b in records]
    )


def test_read_csv_rejects_header_mismatch(spark, out_dir):
    df = create_df(spark, "a int, b int", [(1, 2)])
    with pytest.raises(ValueError, match="has the columns a,b, not b,a"):
        read_csv(
            spark, publish(spark, out_dir, df), "sample", df.select("b", "a").schema
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = folders.materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(folders, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        folders.new_shared_folder(spark, "test")

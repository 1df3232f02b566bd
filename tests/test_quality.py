import pytest

from reelmart.plans.deliveries import jobs as deliveries
from reelmart.plans.quality import jobs
from reelmart.schema import FOREIGN_KEYS, SOURCE_TABLES
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import VersionedFolder
from tests.compare import assert_same_rows, rows
from tests.data import table


def test_duplicate_keys_are_stored_with_row_counts(spark, make_data, out_dir):
    data_dir = make_data(
        lookup=table(
            "kind manager_staff_id", *[("store", 5)] * 2, *[("store", None)] * 2
        ),
        rental=table("inventory_id customer_id", *[(7, 8)] * 3, (8, 7)),
    )
    jobs.check_unique_keys(spark, data_dir, out_dir)
    assert_same_rows(
        VersionedFolder(spark, out_dir).read("repeated_keys"),
        [
            ("store", "manager_staff_id", "5", 2),
            (
                "rental",
                "rental_date,inventory_id,customer_id",
                "2022-01-01 00:00:00+00,7,8",
                3,
            ),
        ],
    )


def test_orphans_are_stored_with_their_keys_and_relationship(spark, make_data, out_dir):
    data_dir = make_data(
        lookup=[{"kind": "language"}],
        film=table("original_language_id", (None,), (4,)),
        film_link=table("film_id kind linked_id", (2, "actor", -1)),
    )
    jobs.check_foreign_keys(spark, data_dir, out_dir)
    assert_same_rows(
        VersionedFolder(spark, out_dir).read("orphan_rows"),
        [
            ("film", "original_language_id", "language", "2", 4),
            ("film_actor", "actor_id", "actor", "-1,2", -1),
        ],
    )


def test_stored_rows_are_checked_against_every_column_rule(spark, make_data):
    films = [(1900, "G"), (1901, "X"), (2155, None), (2156, "g"), (None, "")]
    names = [("language", "x" * 21), ("language", "x" * 20 + "  "), ("city", "")]
    data_dir = make_data(
        film=table("release_year rating", *films), lookup=table("kind name", *names)
    )
    violations_df = jobs.check_table_rules(spark, data_dir)
    assert_same_rows(
        violations_df.filter("breaches > 0"),
        [
            ("film", "release_year", "year_range", 5, 2),
            ("film", "rating", "rating_list", 5, 3),
            ("language", "name", "width", 2, 1),
            ("city", "country_id", "not_null", 1, 1),
        ],
    )
    assert ("payment", "amount", "not_null", 0, 0) in rows(violations_df)


def test_each_film_extract_line_is_ingested_or_quarantined(spark, awkward_dir, out_dir):
    ingested_df = deliveries.ingest_film_extract(spark, awkward_dir, out_dir)
    raw_df = read_tables(spark, awkward_dir)["extract_line"].filter(
        "file_name = 'film.csv'"
    )
    quarantined_df = (
        VersionedFolder(spark, out_dir).read("quarantine").select(raw_df.columns)
    )
    assert ingested_df.count() and quarantined_df.count()
    assert_same_rows(quarantined_df, raw_df.join(ingested_df, "line_id", "left_anti"))


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_orphans_and_their_dependents_are_quarantined(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    tables = read_tables(spark, data_dir)
    source = {name: tables[name].toArrow().to_pylist() for name in SOURCE_TABLES}

    def drop_orphans(rows_by_table: dict[str, list[dict]]) -> dict[str, list[dict]]:
        filtered = dict(rows_by_table)
        for fk in FOREIGN_KEYS:
            parent_ids = {
                None,
                *(row[f"{fk.parent}_id"] for row in rows_by_table[fk.parent]),
            }
            filtered[fk.child] = [
                row for row in filtered[fk.child] if row[fk.column] in parent_ids
            ]
        return filtered

    valid = first_pass = drop_orphans(source)
    while drop_orphans(valid) != valid:
        valid = drop_orphans(valid)
    expected = []
    for name, table_spec in SOURCE_TABLES.items():
        n_in, n_first_pass, n_valid = (
            len(stage[name]) for stage in (source, first_pass, valid)
        )
        id_sum = sum(row[table_spec.columns[0]] for row in valid[name])
        expected.append(
            (name, n_in, n_in - n_first_pass, n_first_pass - n_valid, n_valid, id_sum)
        )
    assert_same_rows(jobs.quarantine_orphans(spark, data_dir, out_dir), expected)

    quarantined_df = VersionedFolder(spark, out_dir).read("payment_set_aside")
    assert quarantined_df.filter("relationship is null").isEmpty()
    assert (
        jobs.quarantine_orphans(spark, out_dir).filter("rows_kept != rows_in").isEmpty()
    )

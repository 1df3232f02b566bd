from decimal import Decimal

from pyspark.sql.functions import array, array_append, col, lit, when

from reelmart.period import MAINTENANCE_CLOCK
from reelmart.plans.maintenance import inserts, jobs, relations
from reelmart.schema import FILM
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import VersionedFolder
from tests.compare import assert_same_rows, rows
from tests.data import at, create_df, table


def test_accepted_and_rejected_customers_are_stored_separately(
    spark, awkward_dir, out_dir
):
    jobs.apply_defaults(spark, awkward_dir, out_dir)
    for partition, accepted in [("accepted", True), ("refused", False)]:
        stored = VersionedFolder(spark, out_dir).read("new_customer", [partition])
        assert rows(stored.select("accepted").distinct()) == [(accepted,)]


def test_film_defaults_are_applied_and_explicit_nulls_preserved(spark, make_data):
    films = read_tables(spark, make_data(film=[{}, {}]))["film"]
    set_columns = array(*map(lit, ["title", "language_id", "fulltext"]))
    set_columns = array_append(set_columns, when(col("film_id") == 2, "rating"))
    requests = films.withColumns(
        {"change_id": col("film_id"), "set_columns": set_columns}
    )
    result = inserts.with_defaults(requests, FILM, MAINTENANCE_CLOCK)
    pricing_columns = ["rental_duration", "rental_rate", "replacement_cost"]
    assert_same_rows(
        result.select("rating", *pricing_columns, "accepted"),
        [
            (rating, 3, Decimal("4.99"), Decimal("19.99"), True)
            for rating in ("G", None)
        ],
    )


def test_surrogate_keys_are_stable_on_rerun_and_continue_across_batches(
    spark, make_data, out_dir
):
    def assign_keys(*change_ids):
        requests = [
            {"change_id": change_id, "kind": "insert"} for change_id in change_ids
        ]
        data = make_data(
            customer_account=[{"customer_id": 40}], change_request=requests
        )
        return sorted(rows(jobs.assign_surrogate_keys(spark, data, out_dir)))

    assert assign_keys(7, 5, 7) == assign_keys(5, 7) == [(5, 41), (7, 42)]
    assert assign_keys(7, 1) == [(1, 43), (7, 42)]
    assert VersionedFolder(spark, out_dir).notes == {"last_customer_id": 43}


def test_update_setting_required_column_to_null_is_fully_rejected(
    spark, make_data, out_dir
):
    update = {"kind": "update", "customer_id": 1, "change_id": 9}
    update |= {"set_columns": ["active", "last_name"], "active": 5}
    data = make_data(customer_account=[{}], change_request=[update] * 2)
    updated = jobs.update_with_timestamp(spark, data, out_dir)
    assert rows(updated.select("active", "last_update")) == [(None, None)]
    rejected = VersionedFolder(spark, out_dir).read("refused_updates")
    assert rows(rejected.select("change_id", "reason")) == [
        (9, "last_name is required")
    ]


def test_key_updates_commit_atomically_and_record_rejection_reasons(
    spark, make_data, out_dir
):
    id_changes = [(1, 10), (1, 11), (2, 1), (3, 12), (4, 12), (99, 13), (1, None)]
    data = make_data(
        film=[{}] * 4,
        inventory=table("film_id", (1,), (99,)),
        film_link=table("film_id kind", (1, "actor"), (1, "category")),
        change_request=[
            row | {"kind": "rekey"} for row in table("film_id new_film_id", *id_changes)
        ],
    )
    jobs.cascade_key_update(spark, data, out_dir)
    folder = VersionedFolder(spark, out_dir)
    assert folder.version == 1
    expected = dict(
        film=[11, 2, 3, 4], inventory=[11, 99], film_actor=[11], film_category=[11]
    )
    for name, ids in expected.items():
        assert_same_rows(folder.read(name).select("film_id"), zip(ids))
    assert dict(
        rows(folder.read("refused_id_changes").select("change_id", "reason"))
    ) == {
        1: "a later request replaces it",
        3: "new id is taken",
        4: "new id is wanted twice",
        5: "new id is wanted twice",
        6: "old id is unknown",
        7: "no new id",
    }


def test_non_cascading_payment_foreign_key_blocks_customer_id_change(spark, make_data):
    tables = read_tables(
        spark, make_data(customer_account=[{}, {}], payment=[{"customer_id": 1}])
    )
    ddl = "change_id long, changed_at timestamp, old_id long, new_id long"
    requests = create_df(
        spark, ddl, [(1, "2022-01-01", 1, 11), (2, "2022-01-01", 2, 12)]
    )
    validated = relations.validate_id_changes(tables, "customer", requests)
    assert_same_rows(
        validated, [(1, 1, 11, "payment still points to the old id"), (2, 2, 12, None)]
    )


def test_both_language_foreign_keys_cascade_updates_and_restrict_deletes(
    spark, make_data
):
    data = make_data(
        lookup=[{"kind": "language"}] * 3,
        film=table("language_id original_language_id", (1, 1), (1, 2), (1, None)),
    )
    tables = read_tables(spark, data)
    changes = create_df(spark, "old_id long, new_id long", [(1, 7)])
    films = relations.cascade_ids(tables, "language", changes, MAINTENANCE_CLOCK)[
        "film"
    ]
    languages = films.select("language_id", "original_language_id")
    assert_same_rows(languages, [(7, 7), (7, 2), (7, None)])
    validated = relations.validate_deletes(tables, "language", tables["language"])
    assert_same_rows(
        validated, [(1, "blocked", 3), (2, "blocked", 1), (3, "deleted", 0)]
    )


def test_restrict_delete_removes_only_unreferenced_customers(spark, make_data, out_dir):
    data = make_data(
        customer_account=[{}] * 4,
        rental=[{"customer_id": 1}],
        payment=[{"customer_id": 2}],
        change_request=[
            {"kind": "delete", "customer_id": key} for key in (1, 2, 3, 9, None)
        ],
    )
    jobs.restrict_delete(spark, data, out_dir)
    remaining = VersionedFolder(spark, out_dir).read("customer")
    assert_same_rows(remaining.select("customer_id"), zip([1, 2, 4]))


def test_inserts_consume_ids_store_rejections_and_are_idempotent(
    spark, make_data, out_dir
):
    insert = {
        "kind": "insert",
        "first_name": "",
        "last_name": "Lee",
        "store_id": 1,
        "address_id": 1,
    }
    insert["set_columns"] = ["first_name", "last_name", "store_id", "address_id"]
    data = make_data(
        lookup=[{"kind": "store"}],
        address=[{}],
        customer_account=[{"customer_id": 10, "store_id": 99}],
        change_request=[
            insert | {"store_id": 99},
            insert,
            insert | {"last_name": None},
        ],
    )
    for _ in range(2):
        customers = jobs.insert_customers(spark, data, out_dir)
        assert_same_rows(
            customers.select("customer_id", "change_id"), [(10, None), (12, 2)]
        )
    folder = VersionedFolder(spark, out_dir)
    assert folder.notes["last_customer_id"] == 13
    assert_same_rows(
        folder.read("refused_customer").select("customer_id", "reason", "column_name"),
        [(11, "dangling", "store_id"), (13, "not_null", "last_name")],
    )


def test_film_merge_computes_fulltext_and_quarantines_invalid_lines(
    spark, make_data, out_dir
):
    def make_line(film_id, title, last_update, rating="G", language="1"):
        fields = [
            str(film_id),
            title,
            r"\N",
            r"\N",
            language,
            r"\N",
            "3",
            "1",
            r"\N",
            "9",
            rating,
        ]
        return "film.csv", "\t".join(
            [*fields, f"{last_update} 00:00:00+00", r"\N", r"\N"]
        )

    lines = [
        make_line(1, "The Vaults", "2022-02-01"),
        make_line(1, "Later but refused", "2022-03-01", rating="X"),
        make_line(2, "Just as old", "2022-01-01"),
        make_line(3, "Vault alarm", "2022-02-01"),
        make_line(4, "No language", "2022-02-01", language="99"),
    ]
    data = make_data(
        lookup=[{"kind": "language"}],
        film=[{}, {}],
        extract_line=table("file_name line", *lines),
    )
    merged = jobs.merge_film_extract(spark, data, out_dir)
    assert merged.dtypes[:-1] == read_tables(spark, data)["film"].dtypes
    assert_same_rows(
        merged.select("film_id", "fulltext", "last_update", "action"),
        [
            (1, "'vault':2", MAINTENANCE_CLOCK, "updated"),
            (2, "x", at("2022-01-01"), "kept"),
            (3, "'alarm':2 'vault':1", at("2022-02-01"), "inserted"),
        ],
    )
    rerun = jobs.merge_film_extract(spark, data, out_dir)
    assert_same_rows(rerun.drop("action"), merged.drop("action"))
    rejected = (
        VersionedFolder(spark, out_dir).read("quarantine").select("line_id", "reason")
    )
    assert_same_rows(rejected, [(2, "rating_list"), (5, "dangling")])


def test_upserts_enforce_target_table_constraints(spark, make_data):
    stores = [(1, 5, 1), (2, 7, 1), (3, 8, 99), (4, 8, 1), (5, 8, 1)]
    lines = [
        ("store.csv", "\t".join([*map(str, row), "2022-02-01 00:00:00+00"]))
        for row in stores
    ]
    data = make_data(
        lookup=[{"kind": "store", "manager_staff_id": 7}],
        address=[{}],
        extract_line=table("file_name line", *lines),
    )
    outcomes = jobs.apply_delivered_rows(spark, data, "store").select(
        "store_id", "outcome"
    )
    expected = ["updated", "duplicate", "dangling", "inserted", "duplicate"]
    assert_same_rows(outcomes, enumerate(expected, start=1))

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from reelmart.plans.warehouse import build, jobs
from reelmart.plans.warehouse.calendar import CALENDAR
from reelmart.schema import SOURCE_TABLES
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import VersionedFolder
from tests.compare import assert_same_rows, rows
from tests.data import at, table

# Intentionally truncated extract lines.
BAD_LINES = [
    (name, "1\tcut") for name in ("rental.csv", "customer.csv", "payment_p2022_01.csv")
]


def rental_line(rental_id, customer_id, updated_on):
    rented_at = "2022-01-01 00:00:00+00"
    return (
        "rental.csv",
        f"{rental_id}\t{rented_at}\t1\t{customer_id}\t\\N\t1\t{updated_on} 00:00:00+00",
    )


def test_date_dimension_has_four_years_and_unknown_member(spark):
    days = {row[0]: row[2:] for row in rows(CALENDAR.dimension(spark))}
    assert len(days) == 1462
    assert days[20220101] == (
        2022,
        1,
        1,
        5,
        "Saturday",
        "January",
        1,
        "2022-1",
        "2022-1",
    )
    assert days[19000101] == (1900, 1, 1, 0, "Monday", "January", 1, "1900-1", "1900-1")


def test_actor_lists_contain_distinct_names_and_placeholders(spark, make_data):
    data_dir = make_data(
        film=[{}, {}],
        actor=table("first_name last_name", ("ANN", "LEE-SMITH"), ("ann", "lee-smith")),
        film_link=table(
            "film_id kind linked_id",
            *[(1, "actor", actor_id) for actor_id in (1, 2, -1)],
            (2, "actor", 99),
        ),
    )
    film_actors_df = jobs.dim_films(spark, data_dir).select("film_id", "actor")
    assert_same_rows(
        film_actors_df, [(1, ["Ann Lee-Smith", "UNKNOWN NAME"]), (2, ["-1"])]
    )


@pytest.mark.parametrize("file", ["language.csv", "payment_p2022_01.csv"])
def test_build_with_malformed_line_publishes_nothing(spark, tmp_path, out_dir, file):
    for name in [*SOURCE_TABLES, "payment_p2022_01"]:
        (tmp_path / f"{name}.csv").touch()
    # Intentionally malformed. The build must fail even though no warehouse row uses the language.
    (tmp_path / file).write_text("1\tEnglish\n")
    with pytest.raises(PySparkException, match=f"{file}: field_count"):
        jobs.build_warehouse(spark, str(tmp_path), out_dir)
    assert not VersionedFolder(spark, out_dir).tables() and not list(
        Path(out_dir).glob("*.csv")
    )


def test_interrupted_build_resumes_without_rewriting_completed_tables(
    spark, awkward_dir, out_dir
):
    def interrupt_write(revision, name, df):
        revision.replace(name, df.limit(1) if name == "dim_customer" else df)
        if name == "dim_customer":
            raise KeyboardInterrupt

    def get_table_locations():
        folder = VersionedFolder(spark, out_dir)
        return {name: folder.locations(name) for name in folder.tables()}

    star = build.define_star_tables(spark, read_tables(spark, awkward_dir))
    with pytest.raises(KeyboardInterrupt):
        build.resume_build(star, VersionedFolder(spark, out_dir), write=interrupt_write)
    partial_locations = get_table_locations()
    assert list(partial_locations) == ["dim_dates", "dim_inventory", "dim_staff"]

    status_df = jobs.resume_warehouse_build(spark, awkward_dir, out_dir).orderBy("step")
    assert [row.built_in_run for row in status_df.collect()] == [1, 1, 1, 2, 2, 2, 2]
    final_locations = get_table_locations()
    assert partial_locations.items() <= final_locations.items()
    for name in star:
        assert_same_rows(VersionedFolder(spark, out_dir).read(name), star[name])

    jobs.resume_warehouse_build(spark, awkward_dir, out_dir)
    assert get_table_locations() == final_locations


@pytest.mark.parametrize(("failures", "finishes"), [(3, True), (4, False)])
def test_failed_table_write_is_retried_three_times(spark, out_dir, failures, finishes):
    attempts = []

    def flaky_write(revision, name, df):
        attempts.append(name)
        if len(attempts) <= failures:
            df = df.filter(assert_true(col("id") < 0).isNull())
        revision.replace(name, df)

    folder = VersionedFolder(spark, out_dir)
    try:
        build.resume_build(
            {"numbers": spark.range(1)}, folder, retry_seconds=0, write=flaky_write
        )
    except PySparkException:
        assert not finishes
    assert (len(attempts), "numbers" in folder) == (4, finishes)


def test_new_build_id_triggers_rebuild(spark, out_dir):
    folder = VersionedFolder(spark, out_dir)
    for size, build_id in [
        (1, "monday"),
        (2, "monday"),
        (3, "tuesday"),
        (4, "tuesday"),
    ]:
        build.resume_build({"numbers": spark.range(size)}, folder, build_id)
    assert rows(build.get_build_status(folder)) == [("numbers", 1, 1, 3)]


@pytest.mark.parametrize(
    "merge", [jobs.merge_fact_rental, jobs.merge_dim_customer, jobs.merge_late_payments]
)
def test_merge_is_idempotent(spark, awkward_dir, out_dir, merge):
    first_result = rows(merge(spark, awkward_dir, out_dir))
    quarantined = rows(VersionedFolder(spark, out_dir).read("quarantine"))
    assert quarantined
    assert_same_rows(merge(spark, awkward_dir, out_dir), first_result)
    assert_same_rows(VersionedFolder(spark, out_dir).read("quarantine"), quarantined)


@pytest.mark.parametrize(
    "merge", [jobs.merge_fact_rental, jobs.merge_dim_customer, jobs.merge_late_payments]
)
def test_merge_is_reapplied_after_rebuild(spark, awkward_dir, out_dir, merge):
    jobs.resume_warehouse_build(spark, awkward_dir, out_dir)
    first_result = rows(merge(spark, awkward_dir, out_dir))
    jobs.resume_warehouse_build(spark, awkward_dir, out_dir, build_id="second")
    assert_same_rows(merge(spark, awkward_dir, out_dir), first_result)


def test_published_table_can_be_republished_after_merge(spark, make_data, out_dir):
    lines = table("file_name line", rental_line(2, 7, "2022-03-01"))
    data_dir = make_data(rental=[{}], extract_line=lines)
    jobs.fact_rental(spark, data_dir, out_dir)
    jobs.merge_fact_rental(spark, data_dir, out_dir)
    assert rows(jobs.publish_warehouse(spark, out_dir).drop("header")) == [
        ("fact_rental", 2, 3)
    ]
    published_df = spark.read.csv(f"{out_dir}/fact_rental.csv", header=True)
    assert_same_rows(published_df.select("customer_id"), [("1",), ("7",)])


def test_resume_rejects_different_input(spark, make_data, out_dir):
    jobs.resume_warehouse_build(spark, make_data(), out_dir)
    with pytest.raises(ValueError, match="began on other input"):
        jobs.resume_warehouse_build(spark, make_data(rental=[{}]), out_dir)


def test_merge_ignores_stale_record_in_later_extract(spark, make_data, out_dir):
    jobs.resume_warehouse_build(spark, make_data(rental=[{}]), out_dir)
    for customer_id, updated_on in [(2, "2022-03-01"), (3, "2022-02-01")]:
        lines = table(
            "file_name line", rental_line(1, customer_id, updated_on), *BAD_LINES
        )
        merged_df = jobs.merge_fact_rental(
            spark, make_data(rental=[{}], extract_line=lines), out_dir
        )
    assert rows(merged_df.select("rental_id", "customer_id")) == [(1, 2)]


def test_month_partitions_without_incoming_payments_are_not_rewritten(
    spark, make_data, out_dir
):
    def get_january_locations():
        return VersionedFolder(spark, out_dir).locations(
            "fact_payment_by_month", ["2022-01"]
        )

    payments = table("payment_date", ("2022-01-15",), ("2022-02-15",))
    jobs.merge_late_payments(spark, make_data(payment=payments), out_dir)
    before = get_january_locations()

    correction = ("payment_p2022_01.csv", "2\t7\t1\t1\t1.00\t2022-02-15 01:00:00+01")
    data_dir = make_data(
        payment=payments, extract_line=table("file_name line", correction, *BAD_LINES)
    )
    merged_df = jobs.merge_late_payments(spark, data_dir, out_dir)
    assert_same_rows(merged_df.select("payment_id", "customer_id"), [(1, 1), (2, 7)])
    assert before and get_january_locations() == before


def test_update_reverted_at_same_timestamp_creates_no_version(spark, make_data):
    store_changes = [
        ("2022-02-01", 2),
        ("2022-02-01", 1),
        ("2022-03-01", 2),
        ("2022-04-01", 1),
    ]
    update = {"kind": "update", "customer_id": 1, "set_columns": ["store_id"]}
    requests = [
        update | change for change in table("changed_at store_id", *store_changes)
    ]
    data_dir = make_data(customer_account=[{}], change_request=requests)
    history_df = jobs.customer_history(spark, data_dir)
    assert_same_rows(
        history_df.select("version", "store_id", "valid_from", "valid_to"),
        [
            (1, 1, None, at("2022-03-01")),
            (2, 2, at("2022-03-01"), at("2022-04-01")),
            (3, 1, at("2022-04-01"), None),
        ],
    )

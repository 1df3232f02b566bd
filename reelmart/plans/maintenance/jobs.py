"""Jobs that apply a data folder's change requests and deliveries, and write new table versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from reelmart.operators.rows import union_all
from reelmart.period import MAINTENANCE_CLOCK
from reelmart.plans.deliveries.lines import parse_delivery
from reelmart.plans.maintenance import inserts, relations, updates, writes
from reelmart.plans.maintenance.requests import filter_by_kind
from reelmart.schema import CUSTOMER, FILM, SOURCE_TABLES
from reelmart.session import for_each_table
from reelmart.sources.folders import materialize
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import open_output_folder


def apply_defaults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = MAINTENANCE_CLOCK,
) -> DataFrame:
    """Apply defaults to new customers and write them to accepted and rejected partitions."""
    requests = filter_by_kind(read_tables(spark, data_dir)["change_request"], "insert")
    partition = when(col("accepted"), "accepted").otherwise("refused")
    folder = open_output_folder(spark, out_dir, "maintenance")
    with folder.revise() as txn:
        txn.replace(
            "new_customer", inserts.with_defaults(requests, CUSTOMER, clock), partition
        )
    return folder.read("new_customer")


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign consecutive IDs to new customers, continuing the table's sequence."""
    tables = read_tables(spark, data_dir)
    requests = filter_by_kind(tables["change_request"], "insert")
    sequences = open_output_folder(spark, out_dir, "maintenance")
    return inserts.assign_ids(sequences, requests, tables["customer"], "customer_id")


def insert_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = MAINTENANCE_CLOCK,
) -> DataFrame:
    """Insert customers with defaults and new IDs, rejecting rows that violate a constraint."""
    tables = read_tables(spark, data_dir)
    requests = filter_by_kind(tables["change_request"], "insert")
    folder = open_output_folder(spark, out_dir, "maintenance")
    return inserts.insert_rows(folder, tables, CUSTOMER, requests, clock)


def apply_delivered_rows(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str | None = None,
    clock: datetime = MAINTENANCE_CLOCK,
) -> DataFrame:
    """Upsert delivered rows into a source table, rejecting stale, orphaned and duplicate rows."""
    tables = read_tables(spark, data_dir)
    target = SOURCE_TABLES[table]
    parsed = parse_delivery(tables["extract_line"], writes.get_incoming_schema(target))
    folder = open_output_folder(spark, out_dir, "maintenance")
    return writes.upsert_rows(folder, tables, target, parsed, clock)


def apply_rental_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = MAINTENANCE_CLOCK,
) -> DataFrame:
    """Upsert delivered rows into the rental table and report each row's outcome."""
    return apply_delivered_rows(spark, data_dir, "rental", out_dir, clock)


def merge_film_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = MAINTENANCE_CLOCK,
) -> DataFrame:
    """Upsert the latest valid record for each film and recompute its `fulltext` column."""
    tables = read_tables(spark, data_dir)
    parsed = writes.validate_film_lines(tables, tables["extract_line"])
    folder = open_output_folder(spark, out_dir, "maintenance")
    action = when(
        col("outcome").isin(*writes.WRITTEN_OUTCOMES), col("outcome")
    ).otherwise("kept")
    films = writes.upsert_rows(folder, tables, FILM, parsed, clock)
    return films.select(*FILM.columns, action.alias("action"))


def update_with_timestamp(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = MAINTENANCE_CLOCK,
) -> DataFrame:
    """Apply column updates to customers, setting `last_update` on every matched row."""
    tables = read_tables(spark, data_dir)
    requests = filter_by_kind(tables["change_request"], "update")
    changes = updates.compute_net_changes(requests, CUSTOMER)
    folder = open_output_folder(spark, out_dir, "maintenance")
    folder.replace(
        customer=updates.apply_changes(
            tables["customer"], changes, CUSTOMER, lit(clock)
        ),
        refused_updates=updates.refused_updates(requests, CUSTOMER),
    )
    return folder.read("customer")


def cascade_key_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = MAINTENANCE_CLOCK,
) -> DataFrame:
    """Atomically update film IDs in `film` and its child tables; return old and new IDs per row."""
    tables = read_tables(spark, data_dir)
    requests = filter_by_kind(tables["change_request"], "rekey")
    requests = requests.withColumnsRenamed(
        {"film_id": "old_id", "new_film_id": "new_id"}
    )
    validated = materialize(relations.validate_id_changes(tables, "film", requests))
    plans = relations.cascade_ids(
        tables, "film", validated.filter(isnull("reason")), clock
    )
    updated_tables = for_each_table(spark, plans, lambda name: materialize(plans[name]))
    open_output_folder(spark, out_dir, "maintenance").replace(
        **{
            name: df.select(*SOURCE_TABLES[name].columns)
            for name, df in updated_tables.items()
        },
        refused_id_changes=relations.refused_id_changes(requests, validated),
    )
    return union_all(_select_film_ids(name, df) for name, df in updated_tables.items())


def restrict_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested customers unless rentals or payments still reference them."""
    tables = read_tables(spark, data_dir)
    requests = filter_by_kind(tables["change_request"], "delete")
    validated = materialize(relations.validate_deletes(tables, "customer", requests))
    deleted = validated.filter(col("outcome") == "deleted")
    remaining = tables["customer"].join(deleted, "customer_id", "left_anti")
    open_output_folder(spark, out_dir, "maintenance").replace(customer=remaining)
    return validated.withColumnsRenamed({"rental": "rentals", "payment": "payments"})


def _select_film_ids(table_name: str, df: DataFrame) -> DataFrame:
    other_keys = [
        name for name in SOURCE_TABLES[table_name].primary_key if name != "film_id"
    ]
    other_id = col(other_keys[0]) if other_keys else lit(None).cast("long")
    return df.select(
        lit(table_name).alias("table_name"),
        "film_id",
        other_id.alias("other_id"),
        "old_film_id",
        "last_update",
    )

"""Merge incremental extracts into stored warehouse tables without rebuilding them.

Each merge initializes the target table unless a build or an earlier merge already has, writes only
the data affected by the delivery, and commits it together with the quarantined lines. Merges are
idempotent, but rerunning one after a rebuild reapplies its delivery.
"""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from reelmart.functions.dates import utc_month_label
from reelmart.operators.batches import Batch, measured
from reelmart.operators.versions import get_latest_records
from reelmart.plans.deliveries.lines import parse_delivery, quarantine
from reelmart.plans.warehouse.dimensions import dim_customer
from reelmart.plans.warehouse.facts import (
    PAYMENT_COLUMNS,
    fact_payment,
    fact_rental,
    with_inventory_columns,
)
from reelmart.schema import CUSTOMER, PAYMENT, RENTAL, Table
from reelmart.session import run_concurrently
from reelmart.sources.extracts import get_valid_rows
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables
from reelmart.sources.upkeep import key_range_partition
from reelmart.sources.versioned import Transaction, VersionedFolder


def merge_rentals(
    warehouse: VersionedFolder, tables: Tables, lines_df: DataFrame
) -> DataFrame:
    """Upsert rentals, replacing an existing row only if the incoming version is strictly newer."""
    table_name = "fact_rental"
    partition_col = key_range_partition("rental_id")
    warehouse.create_if_absent(table_name, fact_rental(tables), partition_col)

    with measured(
        parse_delivery(lines_df, RENTAL)
    ) as batch, warehouse.revise() as revision:
        upserts_df = build_rental_upserts(revision, tables, batch)
        writes = [
            partial(
                revision.upsert,
                table_name,
                upserts_df,
                RENTAL.primary_key,
                partition_col,
            ),
            partial(quarantine, revision, batch),
        ]
        run_concurrently(warehouse.spark, writes)
    return warehouse.read(table_name)


def merge_customers(
    warehouse: VersionedFolder, tables: Tables, lines_df: DataFrame
) -> DataFrame:
    """Upsert incoming customers, refreshing their address columns from the source tables."""
    table_name = "dim_customer"
    partition_col = key_range_partition("customer_id")
    warehouse.create_if_absent(table_name, dim_customer(tables), partition_col)

    with measured(
        parse_delivery(lines_df, CUSTOMER)
    ) as batch, warehouse.revise() as revision:
        revision.upsert(
            table_name,
            build_customer_upserts(tables, batch),
            CUSTOMER.primary_key,
            partition_col,
        )
        quarantine(revision, batch)
    return warehouse.read(table_name)


def merge_payments(
    warehouse: VersionedFolder, tables: Tables, lines_df: DataFrame
) -> DataFrame:
    """Upsert late-arriving and corrected payments, rewriting only the affected month partitions.

    The target is separate from the build's `fact_payment`: it is partitioned by month and has one
    row per key.
    """
    table_name = "fact_payment_by_month"
    keys = list(PAYMENT.primary_key)
    month = utc_month_label("payment_date")
    columns = [*PAYMENT_COLUMNS, month.alias("payment_month")]
    partition_col = col("payment_month")
    if warehouse.started_in(table_name) <= warehouse.started_in("fact_payment"):
        initial_df = fact_payment(
            ChainMap({"payment": tables["payment"].distinct()}, tables)
        )
        with warehouse.revise() as revision:
            revision.replace(table_name, initial_df.select(columns), partition_col)

    parsed_df = parse_delivery(lines_df, PAYMENT)
    valid_row_month = when(isnull("reason"), month)
    with measured(parsed_df, valid_row_month) as batch, warehouse.revise() as revision:
        valid_df = get_valid_rows(batch.rows)
        upserts_df = with_inventory_columns(
            get_latest_records(valid_df, keys, ["line_id"]), batch, tables
        )
        upsert_keys_df = batch.small(valid_df.select(keys).distinct())
        unchanged_df = warehouse.read(table_name, batch.months).join(
            upsert_keys_df, keys, "left_anti"
        )
        revision.replace_parts(
            table_name,
            upserts_df.select(columns).unionByName(unchanged_df),
            partition_col,
            batch.months,
        )
        quarantine(revision, batch)
    return warehouse.read(table_name)


def build_rental_upserts(
    revision: Transaction, tables: Tables, batch: Batch
) -> DataFrame:
    """Build fact rows for the new or updated rentals in a batch of parsed lines."""
    changed_df = get_new_or_updated_rows(revision, "fact_rental", tables, RENTAL, batch)
    inventory_df = batch.small(
        tables["inventory"].transform(batch.only("inventory_id", exact=False))
    )
    return fact_rental({"rental": changed_df, "inventory": inventory_df})


def build_customer_upserts(tables: Tables, batch: Batch) -> DataFrame:
    """Build dimension rows from each customer's latest record in a batch of parsed lines."""
    latest_df = get_latest_records(
        get_valid_rows(batch.rows), CUSTOMER.primary_key, ["last_update", "line_id"]
    )
    address_df = tables["address"].transform(batch.only("address_id", exact=False))
    return dim_customer(
        ChainMap({"customer": latest_df, "address": address_df}, tables)
    )


def get_new_or_updated_rows(
    revision: Transaction, table_name: str, tables: Tables, source: Table, batch: Batch
) -> DataFrame:
    """Return the latest incoming row per key, if it is new or strictly newer than the target's.

    The star schema has no `last_update`, so the timestamps of merged rows go in a separate tracking
    table. This stops a stale line in a later delivery from overwriting newer data. Rebuilding
    `table_name` invalidates the tracked timestamps.
    """
    [key], tracking_table = source.primary_key, f"{source.name}_edit"
    baseline_df = tables[source.name].select(key, "last_update")
    if revision.started_in(tracking_table) < revision.started_in(table_name):
        revision.clear(tracking_table, baseline_df.schema)

    key_filter = batch.only(key, exact=False)
    versions_by_key = (
        key_filter(baseline_df)
        .unionByName(revision.find(tracking_table, key_filter))
        .groupBy(key)
    )
    changed_df = materialize(
        get_latest_records(
            get_valid_rows(batch.rows), [key], ["last_update", "line_id"]
        )
        .join(
            versions_by_key.agg(F.max("last_update").alias("known_update")), key, "left"
        )
        .filter(isnull("known_update") | (col("last_update") > col("known_update")))
        .select(source.columns)
    )
    revision.upsert(
        tracking_table,
        changed_df.select(baseline_df.columns),
        [key],
        key_range_partition(key),
    )
    return changed_df

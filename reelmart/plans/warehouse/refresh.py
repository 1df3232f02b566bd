"""Incrementally refresh the whole star schema from one delivery.

After a refresh, every table matches a full build from the sources with the delivery applied. All
tables are committed in one version, and only keys whose rows changed are written, so an unaffected
table keeps all its files.
"""

from collections import ChainMap
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelmart.operators.batches import Batch, measured
from reelmart.operators.joins import FILTER_BLOCK, join_bloom_filter
from reelmart.operators.rows import union_all
from reelmart.operators.versions import get_latest_records
from reelmart.plans.catalogue.tsvector import with_database_fulltext
from reelmart.plans.deliveries.lines import (
    parse_delivery,
    quarantine,
    get_unexpected_file_lines,
)
from reelmart.plans.maintenance.writes import validate_film_lines
from reelmart.plans.warehouse import merge
from reelmart.plans.warehouse.dimensions import dim_films
from reelmart.plans.warehouse.facts import derive_payment_fact
from reelmart.plans.warehouse.layout import STAR_COLUMNS, read_published
from reelmart.schema import CUSTOMER, FILM, PAYMENT, RENTAL, TEXT
from reelmart.session import for_each_table, run_concurrently
from reelmart.sources.extracts import get_valid_rows
from reelmart.sources.folders import delete_materialized, materialize
from reelmart.sources.tables import Tables
from reelmart.sources.upkeep import key_range_partition
from reelmart.sources.versioned import Transaction, VersionedFolder


def apply_delivery(
    warehouse: VersionedFolder, tables: Tables, lines_df: DataFrame
) -> None:
    """Merge rental, payment, customer and film lines, quarantining invalid or unexpected lines."""
    parsed_dfs = [
        parse_delivery(lines_df, table) for table in (RENTAL, PAYMENT, CUSTOMER)
    ]
    parsed_dfs += [
        validate_film_lines(tables, lines_df),
        get_unexpected_file_lines(lines_df),
    ]
    with ExitStack() as cache_stack, warehouse.revise() as revision:
        batch_actions = [
            partial(cache_stack.enter_context, measured(df)) for df in parsed_dfs
        ]
        rentals, payments, customers, films, _ = batches = run_concurrently(
            warehouse.spark, batch_actions
        )
        customer_upserts_df = merge.build_customer_upserts(tables, customers)
        writes = [
            partial(_merge_facts, revision, tables, rentals, payments),
            partial(_merge_films, revision, tables, films),
            partial(
                _upsert_changed_rows,
                revision,
                "dim_customer",
                customer_upserts_df,
                ["customer_id"],
            ),
            partial(quarantine, revision, *batches),
        ]
        run_concurrently(warehouse.spark, writes)


def summarize_changes_since_build(warehouse: VersionedFolder) -> DataFrame:
    """Return each published table's totals and counts of rows added and removed since its build.

    Rows are compared as stored in CSV, so an empty string equals null. `fulltext` is excluded.

    Every published row is scanned, but only rows with upserted keys are shuffled for a row-level
    comparison. The rest must match the build by row count and checksum. If they don't, or if
    upserts have since been compacted, the whole table is compared row by row.
    """

    def diff_table(name: str) -> DataFrame:
        build_snapshot = warehouse.as_of(warehouse.started_in(name))
        baseline_df = build_snapshot.read(name)
        string_columns = [
            field.name for field in baseline_df.schema if field.dataType == TEXT
        ]
        before_df = baseline_df.replace("", None, string_columns).withColumn(
            "gain", lit(-1)
        )
        combined_df = (
            read_published(warehouse, name).withColumn("gain", lit(1)).union(before_df)
        )
        columns = [column for column in baseline_df.columns if column != "fulltext"]
        if build_snapshot.locations(name) == warehouse.locations(name):
            flagged_df = _flag_change_candidates(
                combined_df, warehouse.upserted_keys(name)
            )
            metrics_df = materialize(_compute_diff_metrics(name, flagged_df, columns))
            if not metrics_df.first().others_differ:
                return metrics_df
            delete_materialized(metrics_df)
        return _compute_diff_metrics(
            name, combined_df.withColumn("is_suspect", lit(True)), columns
        )

    metrics_by_table = for_each_table(warehouse.spark, STAR_COLUMNS, diff_table)
    return union_all(metrics_by_table.values()).drop("others_differ").fillna(0)


def _flag_change_candidates(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Flag rows matching `keys` as `is_suspect`. The Bloom filter may yield false positives."""
    if keys is None:
        return rows.withColumn("is_suspect", lit(False))
    joined_df = join_bloom_filter(rows, keys, keys.count(), "left")
    return joined_df.withColumn("is_suspect", isnotnull(FILTER_BLOCK))


def _compute_diff_metrics(
    name: str, combined_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Compute a table's diff metrics from its current (`gain` = 1) and baseline (`gain` = -1) rows.

    Change candidates are grouped by row value. All other rows fall into a single group, which each
    task partially aggregates before the shuffle.
    """
    row_delta = col("gain")
    is_candidate = col("is_suspect")
    film_id = col("film_id") if "film_id" in columns else lit(0)
    aggregated_df = combined_df.groupBy(
        when(is_candidate, struct(*columns)).alias("suspect")
    ).agg(
        count_if(row_delta > 0).alias("row_count"),
        F.sum(when(row_delta > 0, film_id.cast("decimal(28,0)"))).alias("film_id_sum"),
        F.sum(
            when(~is_candidate, _checksum(combined_df.select(columns)) * row_delta)
        ).alias("drift"),
        F.sum(row_delta).alias("gain"),
    )
    return aggregated_df.select(
        lit(name).alias("table_name"),
        F.sum("row_count").alias("row_count"),
        F.sum("film_id_sum").alias("film_id_sum"),
        F.sum(greatest(row_delta, lit(0))).alias("rows_added"),
        F.sum(greatest(-row_delta, lit(0))).alias("rows_removed"),
        some(isnull("suspect") & ((row_delta != 0) | (col("drift") != 0))).alias(
            "others_differ"
        ),
    )


def _checksum(rows: DataFrame) -> Column:
    """Return a summable row hash. Spark's hash skips nulls, so null flags are hashed as well."""
    values = [
        to_json(name) if dtype.startswith("array") else name
        for name, dtype in rows.dtypes
    ]
    return xxhash64(*values, *map(isnull, rows.columns)).cast("decimal(19,0)")


def _merge_facts(
    revision: Transaction, tables: Tables, rentals: Batch, payments: Batch
) -> None:
    """Upsert both fact tables, propagating rentals' inventory and film IDs to existing payments."""
    keys = ["payment_id", "payment_date"]
    rental_upserts_df = merge.build_rental_upserts(revision, tables, rentals)
    _upsert_changed_rows(revision, "fact_rental", rental_upserts_df, ["rental_id"])
    incoming_df = get_latest_records(get_valid_rows(payments.rows), keys, ["line_id"])
    existing_df = revision.find("fact_payment", rentals.only("rental_id")).join(
        incoming_df, keys, "anti"
    )
    with measured(
        union_all([incoming_df, existing_df]).select(PAYMENT.columns)
    ) as affected_payments:
        rental_df = revision.find(
            "fact_rental", affected_payments.only("rental_id", exact=False)
        )
        _upsert_changed_rows(
            revision,
            "fact_payment",
            derive_payment_fact(affected_payments.rows, rental_df),
            keys,
        )


def _merge_films(revision: Transaction, tables: Tables, batch: Batch) -> None:
    changed_df = merge.get_new_or_updated_rows(
        revision, "dim_films", tables, FILM, batch
    )
    key_filter = batch.only("film_id", exact=False)
    bridge_tables = {
        name: key_filter(tables[name]) for name in ("film_actor", "film_category")
    }
    upserts_df = dim_films(
        ChainMap({"film": with_database_fulltext(changed_df), **bridge_tables}, tables)
    )
    _upsert_changed_rows(revision, "dim_films", upserts_df, ["film_id"])


def _upsert_changed_rows(
    revision: Transaction, name: str, rows: DataFrame, keys: list[str]
) -> None:
    """Upsert `rows`, skipping keys whose incoming and stored rows are identical.

    A single shuffle by key covers both comparing the rows and selecting those with changed keys.
    """
    with measured(rows) as batch:
        existing_df = revision.find(name, batch.only(*keys, exact=False)).withColumn(
            "gain", lit(-1)
        )
        combined_df = (
            batch.rows.withColumn("gain", lit(1))
            .unionByName(existing_df)
            .dropna(subset=keys)
        )
        changed_df = materialize(
            combined_df.repartition(*keys)
            .withColumn(
                "differs", F.sum("gain").over(Window.partitionBy(rows.columns)) != 0
            )
            .withColumn("key_differs", F.max("differs").over(Window.partitionBy(keys)))
            .filter(col("key_differs") & (col("gain") > 0))
            .select(rows.columns)
        )
    if not changed_df.isEmpty():
        revision.upsert(name, changed_df, keys, key_range_partition(keys[0]))
    delete_materialized(changed_df)

"""Full-row upserts into source tables, with database-style constraint checks.

Supports any table with a `last_update` column. Payments lack one and use a separate merge.
"""

from collections import ChainMap
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    nvl2,
    struct,
    when,
)

from reelmart.operators.batches import measured
from reelmart.operators.joins import join_skewed
from reelmart.operators.rows import make_struct, union_all
from reelmart.operators.versions import get_latest_records
from reelmart.plans.catalogue.tsvector import with_database_fulltext
from reelmart.plans.deliveries.lines import parse_delivery, quarantine
from reelmart.plans.quality.rules import get_not_null_rules, get_value_rules
from reelmart.schema import FILM, FOREIGN_KEYS, TEXT, Table, optional
from reelmart.sources.extracts import get_valid_rows
from reelmart.sources.tables import Tables
from reelmart.sources.upkeep import key_range_partition
from reelmart.sources.versioned import VersionedFolder

WRITTEN_OUTCOMES = ("inserted", "updated")

# `fulltext` is optional for incoming films because it is recomputed on every write.
_INCOMING_FILM = replace(FILM, fields=(*FILM.fields[:-1], optional("fulltext", TEXT)))


def get_incoming_schema(table: Table) -> Table:
    """Return the schema that incoming rows for `table` must satisfy."""
    return _INCOMING_FILM if table.name == FILM.name else table


def with_rejection_reason(df: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Add `refusal`: the `reason` and `column_name` of the first rule or foreign key violation."""

    def build_check(is_violated: Column, reason: str, column: str) -> Column:
        return when(is_violated, make_struct(reason=reason, column_name=column))

    rules = get_not_null_rules(get_incoming_schema(table)) + get_value_rules(table)
    checks = [build_check(rule.is_broken(), rule.name, rule.column) for rule in rules]
    joined = df
    for fk in FOREIGN_KEYS:
        if fk.child == table.name:
            parent_key = f"found_{fk.column}"
            parent_ids = tables[fk.parent].select(
                col(f"{fk.parent}_id").alias(parent_key)
            )
            joined = joined.join(parent_ids, col(fk.column) == col(parent_key), "left")
            is_orphaned = isnotnull(fk.column) & isnull(parent_key)
            checks.append(build_check(is_orphaned, "dangling", fk.column))
    return joined.select(*df.columns, coalesce(*checks).alias("refusal"))


def validate_film_lines(tables: Tables, lines: DataFrame) -> DataFrame:
    """Parse film lines, flagging rule and foreign key violations as well as parse errors."""
    validated = with_rejection_reason(
        parse_delivery(lines, _INCOMING_FILM), FILM, tables
    )
    error_columns = {
        name: when(isnull("reason"), col(f"refusal.{name}")).otherwise(col(name))
        for name in ("reason", "column_name")
    }
    return validated.withColumns(error_columns).drop("refusal")


def upsert_rows(
    folder: VersionedFolder,
    tables: Tables,
    table: Table,
    parsed: DataFrame,
    clock: datetime,
) -> DataFrame:
    """Upsert parsed lines into a table in `folder`, initializing it from `tables` if absent.

    The candidate for each key is its latest valid line. The upserted rows, the candidates and their
    outcomes in `<table>_candidate`, and the quarantined lines are committed atomically. Returns the
    stored row and `outcome` for every key that is stored or had a candidate.
    """
    if "last_update" not in table.columns:
        raise ValueError(f"{table.name} has no last_update to tell which row is newer")
    keys = list(table.primary_key)
    partition = key_range_partition(table.columns[0])
    folder.create_if_absent(table.name, tables[table.name], partition)
    tables = ChainMap(folder.tables(), tables)
    log_table = f"{table.name}_candidate"
    with measured(parsed) as batch, folder.revise() as txn:
        candidates = get_latest_records(
            get_valid_rows(batch.rows), keys, ["last_update", "line_id"]
        )
        existing = folder.find(table.name, batch.only(*keys))
        txn.replace(
            log_table, _classify_candidates(candidates, existing, table, tables)
        )
        upserts = txn.read(log_table).filter(col("outcome").isin(*WRITTEN_OUTCOMES))
        txn.upsert(table.name, _apply_triggers(upserts, table, clock), keys, partition)
        quarantine(txn, batch)

    outcomes = folder.read(log_table).select(*keys, "outcome")
    result = folder.read(table.name).join(outcomes, keys, "full")
    return result.select(
        *table.columns, coalesce("outcome", lit("not_sent")).alias("outcome")
    )


def _classify_candidates(
    candidates: DataFrame, existing: DataFrame, table: Table, tables: Tables
) -> DataFrame:
    """Add an `outcome`: `stale`, a rejection reason, `duplicate`, `updated` or `inserted`."""
    keys = list(table.primary_key)
    existing_versions = existing.select(*keys, struct("last_update").alias("before"))
    is_stale = col("before") >= struct("last_update")
    validated = with_rejection_reason(candidates, table, tables).join(
        existing_versions, keys, "left"
    )
    validated = validated.withColumn(
        "outcome", when(is_stale, "stale").otherwise(col("refusal.reason"))
    )
    for unique_columns in table.also_unique:
        validated = _reject_duplicates(
            validated, tables[table.name], keys, list(unique_columns)
        )
    outcome = coalesce("outcome", nvl2("before", lit("updated"), lit("inserted")))
    return validated.select(
        *candidates.columns, outcome.alias("outcome"), "refusal.column_name"
    )


def _reject_duplicates(
    candidates: DataFrame,
    existing: DataFrame,
    keys: list[str],
    unique_columns: list[str],
) -> DataFrame:
    """Mark candidates that violate a unique constraint as `duplicate`.

    A candidate is a duplicate if it matches another existing row, or a valid candidate with a
    lower primary key, on `unique_columns`.
    """
    row_key = struct(*keys)
    valid_candidates = candidates.filter(isnull("outcome")).select(
        *unique_columns, row_key.alias("claimant")
    )
    value_usage = union_all(
        [existing.select(*unique_columns, row_key.alias("holder")), valid_candidates]
    ).groupBy(unique_columns)
    value_usage = value_usage.agg(
        least(F.min("holder"), F.min("claimant")).alias("first_rival"),
        F.max("holder").alias("last_rival"),
        count("claimant").alias("claimants"),
    ).filter(col("claimants") > 0)
    is_duplicate = (col("first_rival") != row_key) | (col("last_rival") != row_key)
    return (
        join_skewed(candidates, value_usage, unique_columns, "left")
        .withColumn("outcome", coalesce("outcome", when(is_duplicate, "duplicate")))
        .select(candidates.columns)
    )


def _apply_triggers(upserts: DataFrame, table: Table, clock: datetime) -> DataFrame:
    """Emulate database triggers: set `last_update` on updates and recompute film `fulltext`."""
    last_update = when(col("outcome") == "updated", clock).otherwise(col("last_update"))
    upserts = upserts.withColumn("last_update", last_update)
    if table.name == FILM.name:
        upserts = with_database_fulltext(upserts)
    return upserts.select(table.columns)

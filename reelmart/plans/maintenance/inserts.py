"""Row inserts with schema defaults and sequential IDs."""

from collections import ChainMap
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from reelmart.operators.ordered import Groups
from reelmart.operators.rows import cached
from reelmart.plans.maintenance.requests import (
    REQUEST_ORDER,
    sets_column,
    settable_columns,
)
from reelmart.plans.maintenance.writes import with_rejection_reason
from reelmart.schema import ClockDefault, Table
from reelmart.sources.tables import Tables
from reelmart.sources.upkeep import key_range_partition
from reelmart.sources.versioned import Transaction, VersionedFolder


def with_defaults(inserts: DataFrame, table: Table, clock: datetime) -> DataFrame:
    """Apply column defaults to each insert request and add an `accepted` flag.

    Defaults apply only to columns that the request does not set. An explicit null is preserved,
    and causes the row to be rejected if the column is required.
    """
    settable = settable_columns(table)

    def resolve_value(name: str) -> Column:
        default = _default_value(table, name, clock)
        return (
            when(sets_column(name), col(name)).otherwise(default)
            if name in settable
            else default
        )

    columns = [
        resolve_value(name).alias(name)
        for name in table.columns
        if name not in table.primary_key
    ]
    null_checks = [
        when(isnull(name), name) for name in settable if name in table.required
    ]
    new_rows = inserts.select("change_id", *columns).distinct()
    return new_rows.withColumn("accepted", coalesce(*null_checks).isNull())


def assign_ids(
    sequences: VersionedFolder, inserts: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Assign the next available `key` to each insert request, in request order and without gaps.

    The IDs and the sequence's last value are committed atomically. A request that already has an
    ID keeps it without consuming another, so rerunning a batch is idempotent.
    """
    with sequences.revise() as txn:
        _allocate_ids(txn, inserts, existing, key)
    request_ids = inserts.select("change_id").distinct()
    return sequences.read(f"assigned_{key}").join(request_ids, "change_id", "left_semi")


def insert_rows(
    folder: VersionedFolder,
    tables: Tables,
    table: Table,
    inserts: DataFrame,
    clock: datetime,
) -> DataFrame:
    """Insert rows into a table in `folder` and return the full table with `change_id` added.

    A request with a missing required value or a foreign key violation is written to
    `refused_<table>` with the reason, and still consumes an ID. The rows, rejections and sequence
    are committed atomically. Previously processed requests are skipped.
    """
    [key] = table.primary_key
    partition = key_range_partition(key)
    rejected_log = f"refused_{table.name}"
    inserted_log = f"inserted_{table.name}"
    folder.create_if_absent(table.name, tables[table.name], partition)
    pending = inserts
    for log_table in (rejected_log, inserted_log):
        if log_table in folder:
            pending = pending.join(
                folder.read(log_table).select("change_id"), "change_id", "left_anti"
            )

    with folder.revise() as txn:
        _allocate_ids(txn, pending, folder.read(table.name), key)
        ids = txn.read(f"assigned_{key}")
        new_rows = (
            with_defaults(pending, table, clock).drop("accepted").join(ids, "change_id")
        )
        with cached(
            with_rejection_reason(new_rows, table, ChainMap(folder.tables(), tables))
        ) as validated:
            accepted = validated.filter(isnull("refusal"))
            txn.upsert(table.name, accepted.select(table.columns), [key], partition)
            txn.append(inserted_log, accepted.select("change_id", key))
            rejected = validated.filter(isnotnull("refusal")).select(
                *new_rows.columns, "refusal.*"
            )
            txn.append(rejected_log, rejected)
    inserted_ids = folder.read(inserted_log).join(
        inserts.select("change_id"), "change_id", "left_semi"
    )
    return folder.read(table.name).join(inserted_ids, key, "left")


def _allocate_ids(
    txn: Transaction, inserts: DataFrame, existing: DataFrame, key: str
) -> None:
    """Record new IDs in `assigned_<key>` for requests without one, and advance the sequence."""
    id_table = f"assigned_{key}"
    pending = inserts.select(*REQUEST_ORDER).distinct().withColumn("sequence", lit(key))
    if id_table in txn:
        pending = pending.join(txn.read(id_table), "change_id", "left_anti")

    max_ids = [existing.select(F.max(key)).first()[0], txn.notes.get(f"last_{key}")]
    last_value = max((value for value in max_ids if value is not None), default=0)
    pending_count = pending.count()
    if pending_count or id_table not in txn:
        numbered = Groups.of_size("sequence", [key], pending_count).number(
            pending, REQUEST_ORDER, "place"
        )
        ids = numbered.select("change_id", (col("place") + last_value).alias(key))
        txn.append(id_table, ids)
        txn.notes[f"last_{key}"] = last_value + pending_count


def _default_value(table: Table, name: str, clock: datetime) -> Column:
    default = table.default(name)
    clock_defaults = {
        ClockDefault.NOW: clock,
        ClockDefault.TODAY: clock.astimezone(UTC).date(),
    }
    return lit(clock_defaults.get(default, default)).cast(table.schema[name].dataType)

"""Build a copy of the source tables with referential integrity enforced.

An orphan references a missing parent row. A dependent is any other row that references an orphan
or another dependent. The foreign key graph is acyclic, so tables are validated in topological
order, parents first, and each is read once.
"""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from reelmart.operators.rows import cached, literal_rows, make_struct, union_all
from reelmart.schema import FOREIGN_KEYS, SOURCE_TABLES
from reelmart.session import for_each_table
from reelmart.sources.tables import Tables
from reelmart.sources.versioned import Transaction, Snapshot, VersionedFolder

_VIOLATION_SCHEMA = "struct<fault: string, relationship: string>"


def quarantine_orphans(tables: Tables, target: VersionedFolder) -> None:
    """Write each table's valid rows to `<name>` and quarantine the rest in `<name>_set_aside`.

    Quarantined rows include a `fault` (`orphan` or `dependent`) and the violated `relationship`.
    """
    sorter = TopologicalSorter()
    for fk in FOREIGN_KEYS:
        sorter.add(fk.child, fk.parent)
    sorter.prepare()
    with target.revise() as transaction:
        while ready_tables := sorter.get_ready():
            for_each_table(
                target.spark, ready_tables, partial(_split_orphans, tables, transaction)
            )
            sorter.done(*ready_tables)


def summarize_orphans(snapshot: Snapshot) -> DataFrame:
    """Count the valid, orphan and dependent rows written for each source table."""
    dfs = [
        literal_rows(snapshot.spark, [{"table_name": name} for name in SOURCE_TABLES])
    ]
    for name, table in SOURCE_TABLES.items():
        label = lit(name).alias("table_name")
        id_column = col(table.columns[0]).alias("id")
        dfs.append(
            snapshot.read(name).select(label, lit("none").alias("fault"), id_column)
        )
        dfs.append(snapshot.read(f"{name}_set_aside").select(label, "fault"))
    violation_type = col("fault")
    return (
        union_all(dfs)
        .groupBy("table_name")
        .agg(
            count(violation_type).alias("rows_in"),
            count_if(violation_type == "orphan").alias("orphan_rows"),
            count_if(violation_type == "dependent").alias("dependent_rows"),
            count_if(violation_type == "none").alias("rows_kept"),
            zeroifnull(F.sum(col("id").cast("decimal(28,0)"))).alias("kept_id_sum"),
        )
    )


def _split_orphans(tables: Tables, revision: Transaction, name: str) -> None:
    df = tables[name]
    orphan_checks = []
    dependent_checks = []
    for fk in FOREIGN_KEYS:
        if fk.child == name:
            is_parent_valid = col(f"{fk.column}_is_kept")
            relationship = f"{fk.column} -> {fk.parent}"
            parent_keys = _read_parent_keys(revision, fk.parent).toDF(
                fk.column, f"{fk.column}_is_kept"
            )
            df = df.join(parent_keys, fk.column, "left")
            is_orphan = isnotnull(fk.column) & is_parent_valid.isNull()
            orphan_checks.append(
                when(is_orphan, make_struct(fault="orphan", relationship=relationship))
            )
            dependent_checks.append(
                when(
                    ~is_parent_valid,
                    make_struct(fault="dependent", relationship=relationship),
                )
            )

    columns = SOURCE_TABLES[name].columns
    violation = coalesce(
        *orphan_checks, *dependent_checks, lit(None).cast(_VIOLATION_SCHEMA)
    ).alias("finding")
    with cached(
        df.select(*columns, violation).select(*columns, "finding.*")
    ) as validated_df:
        revision.replace(name, validated_df.filter(isnull("fault")).select(columns))
        revision.replace(f"{name}_set_aside", validated_df.filter(isnotnull("fault")))


def _read_parent_keys(revision: Transaction, name: str) -> DataFrame:
    valid_keys = revision.read(name).select(f"{name}_id", lit(True))
    return valid_keys.union(
        revision.read(f"{name}_set_aside").select(f"{name}_id", lit(False))
    )

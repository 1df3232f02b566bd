"""Atomic and resumable builds of the seven star schema tables."""

import hashlib
import logging
import time
from collections.abc import Callable, Iterable
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelmart.operators.rows import control_totals, union_all
from reelmart.plans.warehouse import dimensions, facts
from reelmart.plans.warehouse.calendar import CALENDAR, Calendar
from reelmart.plans.warehouse.layout import STAR_COLUMNS, read_published
from reelmart.schema import SOURCE_TABLES
from reelmart.session import for_each_table, run_concurrently
from reelmart.sources import folders, releases
from reelmart.sources.published import write_csv
from reelmart.sources.tables import LazyTables, Tables
from reelmart.sources.versioned import (
    NotPublishedError,
    Transaction,
    Snapshot,
    VersionedFolder,
)

log = logging.getLogger(__name__)

TableWriter = Callable[[Transaction, str, DataFrame], None]

# Source columns that no star table reads. A build validates them but never writes them.
UNUSED_COLUMNS = """
    activebool address2 create_date last_update original_language_id password picture username
""".split()

# Sources that a build scans only once, in full, so they do not need to be materialized.
_SINGLE_SCAN_TABLES = ("customer", "film", "rental", "payment")


def define_star_tables(
    spark: SparkSession,
    sources: Tables,
    calendar: Calendar = CALENDAR,
    stored: Snapshot | None = None,
) -> Tables:
    """Lazily define the five dimensions and two fact tables, in build order.

    If `stored` is given, the payment fact is derived from the rental fact already written there.
    """

    def build_payment_fact(_: Tables) -> DataFrame:
        return facts.derive_payment_fact(sources["payment"], stored.read("fact_rental"))

    builders = {
        "dim_dates": lambda _: calendar.dimension(spark),
        "dim_inventory": dimensions.dim_inventory,
        "dim_staff": dimensions.dim_staff,
        "dim_customer": dimensions.dim_customer,
        "dim_films": dimensions.dim_films,
        "fact_rental": facts.fact_rental,
        "fact_payment": facts.fact_payment if stored is None else build_payment_fact,
    }
    return LazyTables(builders, lambda name: builders[name](sources))


def stage_extracts(spark: SparkSession, extracts: Tables) -> Tables:
    """Stage the extracts so that a build parses and validates each line exactly once."""

    def stage_table(name: str) -> DataFrame:
        df = extracts[name].drop(*UNUSED_COLUMNS)
        return df if name in _SINGLE_SCAN_TABLES else folders.materialize(df)

    return for_each_table(spark, extracts, stage_table)


def build_star(sources: Tables, warehouse: VersionedFolder) -> None:
    """Atomically write the seven tables and publish them as CSV. Each is computed once."""
    spark = warehouse.spark
    with releases.release(spark, warehouse.root) as draft, warehouse.revise() as txn:
        star_tables = define_star_tables(spark, sources, stored=txn)

        def publish_table(name: str) -> None:
            _write_csv(draft, txn, name)

        def build_table(name: str) -> None:
            txn.replace(name, star_tables[name])
            if name == "fact_rental":
                run_concurrently(
                    spark,
                    [
                        partial(build_table, "fact_payment"),
                        partial(publish_table, name),
                    ],
                )
            else:
                publish_table(name)

        for_each_table(
            spark, [name for name in star_tables if name != "fact_payment"], build_table
        )


def publish_changed(
    warehouse: VersionedFolder, names: Iterable[str] = STAR_COLUMNS
) -> None:
    """Publish CSVs for the stored tables that have changed since they were last published."""
    spark = warehouse.spark
    with releases.release(spark, warehouse.root) as draft:
        stale_tables = [
            name
            for name in names
            if name in warehouse
            and releases.get_release_label(spark, warehouse.root, f"{name}.csv")
            != _get_version_label(warehouse, name)
        ]
        for_each_table(spark, stale_tables, partial(_write_csv, draft, warehouse))


def summarize_published_tables(warehouse: VersionedFolder) -> DataFrame:
    """Return the header and control totals of each table, read from its CSV files."""

    def summarize_table(name: str) -> DataFrame:
        published = read_published(warehouse, name)
        header = lit(",".join(published.columns)).alias("header")
        return published.select(
            lit(name).alias("table_name"), header, *control_totals(published)
        )

    names = [name for name in STAR_COLUMNS if name in warehouse]
    if not names:
        raise NotPublishedError(f"{warehouse.root} holds no table of the star schema")
    return union_all(for_each_table(warehouse.spark, names, summarize_table).values())


def compute_input_fingerprint(spark: SparkSession, sources: Tables) -> str:
    """Hash the source file paths and the modification times of each table's first and last file."""
    file_metadata = []
    for name in SOURCE_TABLES:
        files = sorted(sources[name].inputFiles())
        mtimes = [
            folders.get_modification_time(spark, unquote(file))
            for file in files[:1] + files[-1:]
        ]
        file_metadata += [files, mtimes]
    return _digest(file_metadata)


def resume_build(
    star_tables: Tables,
    warehouse: VersionedFolder,
    build_id: str = "first",
    retries: int = 3,
    retry_seconds: float = 30.0,
    write: TableWriter = Transaction.replace,
    source: str | None = None,
) -> None:
    """Write the tables sequentially, skipping those completed by an earlier run of this build.

    Each table is committed atomically with its completion marker. A different `build_id` restarts
    the build, and readers see the previous version of each table until it has been rebuilt.
    `source` identifies the input; resuming a build that started on a different input raises
    ValueError.
    """
    with warehouse.revise() as txn:
        if txn.notes.get("build_id") != build_id:
            txn.notes.update(build_id=build_id, run=0, built_in_run={}, source=source)
        if source and txn.notes.get("source") not in (None, source):
            raise ValueError(
                f"build {build_id} began on other input; give a new build_id"
            )
        txn.notes["run"] += 1

    for name in star_tables:
        failures = 0
        while name not in warehouse.notes["built_in_run"]:
            try:
                with warehouse.revise() as txn:
                    write(txn, name, star_tables[name])
                    txn.notes["built_in_run"][name] = txn.notes["run"]
            except (Py4JJavaError, PySparkException, OSError):
                failures += 1
                if failures > retries:
                    raise
                log.warning(
                    "%s failed; retry %d of %d", name, failures, retries, exc_info=True
                )
                time.sleep(retry_seconds)


def get_build_status(warehouse: VersionedFolder) -> DataFrame:
    """Return the step, run number and row count of each completed table in a resumable build."""
    return union_all(
        warehouse.read(name).select(
            lit(name).alias("table_name"),
            lit(step).alias("step"),
            lit(run).alias("built_in_run"),
            count("*").alias("row_count"),
        )
        for step, (name, run) in enumerate(
            warehouse.notes["built_in_run"].items(), start=1
        )
    )


def _write_csv(draft: releases.StagedRelease, stored: Snapshot, name: str) -> None:
    write_csv(draft, name, stored.read(name), _get_version_label(stored, name))


def _get_version_label(stored: Snapshot, name: str) -> str:
    """Return a hash identifying a table's version, independent of where its folder is mounted."""
    locations = stored.locations(name) + stored.upsert_locations(name)
    return _digest([folder.removeprefix(stored.root) for folder in locations])


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()

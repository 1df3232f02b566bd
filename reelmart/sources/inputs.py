"""Read a job's input tables from any supported folder format."""

import re
from collections import ChainMap

from pyspark.sql import SparkSession

from reelmart.operators.rows import union_all
from reelmart.schema import SOURCE_TABLES
from reelmart.sources import folders
from reelmart.sources.extracts import EXTRACTS, ExtractFolder
from reelmart.sources.tables import (
    LazyTables,
    Tables,
    get_file_stem,
    read_parquet_tables,
)
from reelmart.sources.versioned import VersionedFolder


def read_tables(
    spark: SparkSession, data_dir: str, check_columns: bool = False
) -> Tables:
    """Read source tables and feeds from a folder of Parquet files, extracts or versioned tables.

    This lets one job's output be the next job's input. If a table exists in several formats, the
    versioned table takes precedence, then the extract, then the Parquet file. Versioned monthly
    payment tables are unioned into `payment`.
    """
    parquet_tables = read_parquet_tables(spark, data_dir, check_columns)
    return ChainMap(_open_table_directories(spark, data_dir), parquet_tables)


def read_source_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the source tables in a folder, ignoring feeds, reports, views and unrelated files."""
    directory_tables = _open_table_directories(spark, data_dir)
    file_names = folders.list_folder(spark, data_dir)
    table_names = [
        name
        for name in SOURCE_TABLES
        if name in directory_tables or f"{get_file_stem(name)}.parquet" in file_names
    ]
    return LazyTables(table_names, read_tables(spark, data_dir).__getitem__)


def payment_months(tables: Tables) -> list[str]:
    """Return the sorted names of the monthly payment tables, such as `payment_p2022_03`."""
    return sorted(
        name for name in tables if re.fullmatch(r"payment_p\d{4}_\d{2}", name)
    )


def _open_table_directories(spark: SparkSession, data_dir: str) -> Tables:
    versioned_tables = VersionedFolder(spark, data_dir).tables()
    sources = [versioned_tables]
    if monthly_table_names := payment_months(versioned_tables):
        sources.append(
            LazyTables(
                ["payment"],
                lambda _: union_all(map(versioned_tables.get, monthly_table_names)),
            )
        )
    if any(
        folders.exists(spark, f"{data_dir}/{name}") for name in (EXTRACTS, "film.csv")
    ):
        sources.append(ExtractFolder(spark, data_dir).tables())
    return ChainMap(*sources)

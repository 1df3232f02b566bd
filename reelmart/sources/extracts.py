"""Read and write tab-separated extracts: one per table, and one per month for payments.

An extract is a file or a folder of files, named like `<table>.csv` or `payment_p2022_03.csv`.
See `reelmart.functions.fields` for the field encoding.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    contains,
    date_format,
    format_string,
    get,
    isnull,
    lit,
    raise_error,
    regexp_count,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reelmart.functions.dates import utc_date
from reelmart.functions.fields import NULL_FIELD, decode_field, encode_field
from reelmart.operators.rows import (
    with_pushdown_barrier,
    quoted_col,
    explode_records,
    make_struct,
)
from reelmart.schema import PAYMENT, SOURCE_TABLES, Table
from reelmart.sources import folders, releases
from reelmart.sources.tables import LazyTables, Tables

EXTRACTS = "extracts"
SEPARATOR = "\t"

_PAYMENT_FILE = re.compile(r"payment_p\d{4}_\d{2}\.csv")
_PAYMENT_FILE_FORMAT = "'payment_p'yyyy_MM'.csv'"


def payment_file_name(month: date) -> str:
    return f"payment_p{month:%Y_%m}.csv"


def extract_line(schema: StructType) -> Column:
    """Serialize a row with the given schema to an extract line, without a line terminator."""
    fields = [encode_field(quoted_col(field.name), field.dataType) for field in schema]
    return concat_ws(SEPARATOR, *fields)


def split_fields(line: Column | str) -> Column:
    return split(line, SEPARATOR, -1)


def count_null_fields(line: Column | str) -> Column:
    """Count the null fields in a line."""
    count = regexp_count(line, lit(r"(?<![^\t])\\N(?![^\t])"))
    return when(contains(line, lit(NULL_FIELD)), count).otherwise(0)


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the `line` column, adding the table's typed columns, `reason` and `column_name`.

    `reason` is null for a valid line, and otherwise `field_count`, `missing_value` or `bad_value`.
    For the last two, `column_name` identifies the first invalid field.
    """
    decoded_df, parse_error = _decode_lines(lines_df, table)
    return with_pushdown_barrier(decoded_df, fault=parse_error).select(
        *lines_df.columns, *table.columns, "fault.*"
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_lines`, dropping the raw line and error columns."""
    return parsed_df.filter(isnull("reason")).drop("line", "reason", "column_name")


def write_extract(df: DataFrame, table_name: str, folder: str) -> None:
    """Write a table's extract to `folder`. Payments are split into one extract per UTC month."""
    line = extract_line(df.schema).alias("line")
    if table_name != PAYMENT.name:
        df.select(line).write.text(f"{folder}/{table_name}.csv")
        return
    file_name = date_format(utc_date("payment_date"), _PAYMENT_FILE_FORMAT).alias(
        "file"
    )
    staging_dir = f"{folder}/_payment_months"
    df.select(line, file_name).write.partitionBy("file").text(staging_dir)
    for name in folders.list_partition_values(df.sparkSession, staging_dir, "file"):
        folders.rename(
            df.sparkSession, f"{staging_dir}/file={name}", f"{folder}/{name}"
        )


class ExtractFolder:
    """Reader for a plain extract folder, or the current release of `name` in replication output."""

    def __init__(self, spark: SparkSession, path: str, name: str = EXTRACTS):
        releases.finalize_releases(spark, path)
        manifest = releases.get_release_label(spark, path, name)
        self._spark = spark
        self.path = path if manifest is None else f"{path}/{name}"
        self._present = folders.list_folder(spark, self.path)
        self._listed = None if manifest is None else manifest.split()

    def file_names(self, table_name: str) -> list[str]:
        """Return a table's extract file names, raising `FileNotFoundError` if any is missing.

        Replication output has a manifest of the payment months written, which may list none. A
        plain folder must contain at least one payment extract.
        """
        if table_name != PAYMENT.name:
            expected = [f"{table_name}.csv"]
        elif self._listed is not None:
            expected = list(filter(_PAYMENT_FILE.fullmatch, self._listed))
        else:
            expected = list(filter(_PAYMENT_FILE.fullmatch, self._present)) or [
                "payment_p*.csv"
            ]
        for name in expected:
            if name not in self._present:
                raise FileNotFoundError(
                    f"the extract {name} is missing from {self.path}"
                )
        return expected

    def lines(self, *table_names: str) -> DataFrame:
        """Read the tables' extracts in a single scan, returning `file_path` and `line` columns."""
        paths = [
            f"{self.path}/{file}"
            for name in table_names
            for file in self.file_names(name)
        ]
        raw_df = self._spark.read.text(paths, lineSep="\n")
        return raw_df.select("_metadata.file_path", col("value").alias("line"))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. A malformed line fails the job that reads it."""
        decoded_df, parse_error = _decode_lines(self.lines(table.name), table)
        error_detail = concat_ws(
            " in ", parse_error["reason"], parse_error["column_name"]
        )
        error_message = format_string(
            "unreadable line in %s: %s", "file_path", error_detail
        )
        row = when(parse_error.isNull(), struct(*table.columns)).otherwise(
            raise_error(error_message)
        )
        # Use a generator so a pushed-down filter cannot drop a malformed line before validation.
        return decoded_df.select(explode_records(row))

    def tables(self) -> Tables:
        """Return all fifteen source tables, failing fast if an extract is missing."""
        for name in SOURCE_TABLES:
            self.file_names(name)
        return LazyTables(SOURCE_TABLES, lambda name: self.read(SOURCE_TABLES[name]))


def _decode_lines(lines_df: DataFrame, table: Table) -> tuple[DataFrame, Column]:
    """Return the lines with typed columns added, and a parse error expression (null if valid)."""
    decoded_columns, error_positions = {}, []
    for position, field in enumerate(table.fields):
        raw = get("fields", position)
        decoded_columns[field.name] = decode_field(raw, field.dataType)
        is_null = isnull(field.name)
        error_positions.append(
            when(is_null & (raw != NULL_FIELD) if field.nullable else is_null, position)
        )
    decoded_df = lines_df.withColumn("fields", split_fields("line")).withColumns(
        decoded_columns
    )

    first_error_pos = col("first_faulty")
    reason = when(
        get("fields", first_error_pos) == NULL_FIELD, "missing_value"
    ).otherwise("bad_value")
    parse_error = when(
        size("fields") != len(table.fields),
        make_struct(reason="field_count", column_name=None),
    ).when(
        first_error_pos.isNotNull(),
        make_struct(
            reason=reason, column_name=get(lit(table.columns), first_error_pos)
        ),
    )
    return (
        decoded_df.withColumn("first_faulty", coalesce(*error_positions)),
        parse_error,
    )

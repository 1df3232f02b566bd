"""Parse a delivery's raw rows (`line_id`, `file_name`, `line`), any of which may be invalid."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from reelmart import period
from reelmart.functions.dates import months_in_range
from reelmart.operators.batches import Batch
from reelmart.operators.rows import union_all
from reelmart.schema import SOURCE_TABLES, Table
from reelmart.sources.extracts import parse_lines, payment_file_name
from reelmart.sources.versioned import Transaction

QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ["line_id", "file_name", "reason", "column_name", "line"]

FileNames = Mapping[str, Sequence[str]]

# File names that a delivery may contain for each table.
EXPECTED_FILES: FileNames = {
    "rental": ["rental.csv"],
    "customer": ["customer.csv"],
    "film": ["film.csv"],
    "payment": [
        payment_file_name(month)
        for month in months_in_range(period.FIRST_DAY, period.LAST_DAY)
    ],
}


def filter_table_lines(
    lines: DataFrame, table: Table, files: FileNames = EXPECTED_FILES
) -> DataFrame:
    return lines.filter(
        col("file_name").isin(*files.get(table.name, [f"{table.name}.csv"]))
    )


def parse_delivery(
    lines: DataFrame, table: Table, files: FileNames = EXPECTED_FILES
) -> DataFrame:
    """Parse one table's lines into typed columns, setting `reason` on invalid lines."""
    return parse_lines(filter_table_lines(lines, table, files), table)


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their original text and rejection reason."""
    return parsed.filter(isnotnull("reason")).select(*QUARANTINE_COLUMNS)


def get_unexpected_file_lines(
    lines: DataFrame, files: FileNames = EXPECTED_FILES
) -> DataFrame:
    """Return lines from unexpected files with the rejection reason `unknown_file`."""
    expected_names = [name for names in files.values() for name in names]
    error_columns = {
        "reason": lit("unknown_file"),
        "column_name": lit(None).cast("string"),
    }
    return lines.filter(~col("file_name").isin(expected_names)).withColumns(
        error_columns
    )


def get_quarantine_lines(
    lines: DataFrame, files: FileNames = EXPECTED_FILES
) -> DataFrame:
    """Return all lines in a delivery that are invalid or come from an unexpected file."""
    invalid_dfs = [
        get_invalid_lines(parse_delivery(lines, SOURCE_TABLES[name], files))
        for name in files
    ]
    return union_all([*invalid_dfs, get_unexpected_file_lines(lines, files)])


def quarantine(revision: Transaction, *batches: Batch) -> None:
    """Append invalid lines to the quarantine table, skipping any that are already there."""

    def get_new_invalid_lines(batch: Batch) -> DataFrame:
        invalid_lines = get_invalid_lines(batch.rows)
        if QUARANTINE not in revision:
            return invalid_lines
        existing_lines = revision.read(QUARANTINE).transform(batch.only("line_id"))
        return invalid_lines.join(
            existing_lines, ["line_id", "file_name", "line"], "left_anti"
        )

    revision.append(
        QUARANTINE,
        union_all(map(get_new_invalid_lines, batches)).select(*QUARANTINE_COLUMNS),
    )

"""Jobs that process a data folder's raw `extract_line` feed. Invalid lines never fail a job."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.rows import cached
from reelmart.plans.deliveries import inspection, lines
from reelmart.schema import FILM, PAYMENT, RENTAL, Table
from reelmart.sources.extracts import get_valid_rows
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import open_output_folder


def ingest_payment_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the monthly payment extracts into one typed table and quarantine invalid lines."""
    return _ingest(spark, data_dir, out_dir, PAYMENT)


def ingest_film_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the film extract, decoding text and array fields, and quarantine invalid lines."""
    return _ingest(spark, data_dir, out_dir, FILM).drop("file_name")


def quarantine_extract_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each extract line against its file's table and quarantine invalid lines."""
    invalid_lines = lines.get_quarantine_lines(
        read_tables(spark, data_dir)["extract_line"]
    )
    return open_output_folder(spark, out_dir, "delivery").save(
        lines.QUARANTINE, invalid_lines
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List film extract fields that violate a not-null, width, type or value constraint."""
    raw_lines = read_tables(spark, data_dir)["extract_line"]
    return inspection.find_invalid_fields(
        lines.filter_table_lines(raw_lines, FILM), FILM
    )


def reconcile_rental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rental extract with stored rentals, reporting new rows and changed columns."""
    tables = read_tables(spark, data_dir)
    incoming = get_valid_rows(lines.parse_delivery(tables["extract_line"], RENTAL))
    return inspection.diff_against_stored(incoming, tables["rental"], RENTAL)


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: Table
) -> DataFrame:
    output_folder = open_output_folder(spark, out_dir, "delivery")
    raw_lines = read_tables(spark, data_dir)["extract_line"]
    with cached(lines.parse_delivery(raw_lines, table)) as parsed:
        output_folder.replace(
            **{table.name: get_valid_rows(parsed)},
            quarantine=lines.get_invalid_lines(parsed)
        )
    return output_folder.read(table.name)

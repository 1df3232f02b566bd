"""Inventory jobs. Each processes all copies in a single batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart import period
from reelmart.plans.stock import availability, loans
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import open_output_folder


def inventory_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each copy is in stock."""
    tables = read_tables(spark, data_dir)
    status = availability.stock_status(tables["inventory"], tables["rental"])
    return status.select("inventory_id", "in_stock")


def inventory_held_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customer, if any, is currently renting each copy."""
    tables = read_tables(spark, data_dir)
    status = availability.stock_status(tables["inventory"], tables["rental"])
    return status.select("inventory_id", "customer_id")


def film_in_stock(
    spark: SparkSession,
    data_dir: str,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """List the in-stock copies, optionally filtered by film or store."""
    tables = read_tables(spark, data_dir)
    return availability.get_film_copies(
        tables, in_stock=True, film_id=film_id, store_id=store_id
    )


def film_not_in_stock(
    spark: SparkSession,
    data_dir: str,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """List the rented-out copies, optionally filtered by film or store."""
    tables = read_tables(spark, data_dir)
    return availability.get_film_copies(
        tables, in_stock=False, film_id=film_id, store_id=store_id
    )


def daily_stock_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.LAST_DAY,
) -> DataFrame:
    """Write a daily snapshot fact table of rented-out and in-stock counts per store."""
    snapshot = availability.compute_daily_stock(
        read_tables(spark, data_dir), first_day, last_day
    )
    return open_output_folder(spark, out_dir, "warehouse").save(
        "fact_daily_stock", snapshot
    )


def returns_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals by rental month, return month and return weekday."""
    return loans.count_returns_by_calendar(read_tables(spark, data_dir)["rental"])


def overlapping_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that started before the copy was returned, making stock reports unreliable."""
    return loans.find_overlapping_rentals(read_tables(spark, data_dir)["rental"])

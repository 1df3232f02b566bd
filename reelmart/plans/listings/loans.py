"""Rental listings and counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, last_day, zeroifnull

from reelmart.functions.dates import MICROS_PER_SECOND, date_key, utc_date
from reelmart.functions.numbers import floor_div
from reelmart.functions.text import full_name
from reelmart.operators.joins import lookup_attributes
from reelmart.plans.billing.charges import priced_rentals, returned_overdue_micros
from reelmart.plans.stock.availability import open_rentals
from reelmart.plans.warehouse.calendar import CALENDAR, day_attributes
from reelmart.sources.inputs import read_tables


def open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rentals that have not been returned."""
    return open_rentals(read_tables(spark, data_dir)["rental"]).drop("return_date")


def loans_with_clerk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rental with the name of the employee who processed it, if known."""
    tables = read_tables(spark, data_dir)
    rentals = tables["rental"].select("rental_id", "rental_date", "staff_id")
    clerks = tables["staff"].select("staff_id", full_name().alias("clerk"))
    return lookup_attributes(rentals, "staff_id", clerks)


def loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate and allowed duration of each rental with a known film."""
    rentals = priced_rentals(read_tables(spark, data_dir))
    return rentals.select(
        "rental_id", "customer_id", "film_id", "rental_rate", "rental_duration"
    )


def loan_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late each rental was returned, in whole seconds; 0 if on time or still open."""
    delay = floor_div(returned_overdue_micros(), MICROS_PER_SECOND).alias(
        "seconds_late"
    )
    return priced_rentals(read_tables(spark, data_dir)).select("rental_id", delay)


def loan_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each rental's start and return dates to the calendar dimension's `date_id`."""
    return read_tables(spark, data_dir)["rental"].select(
        "rental_id",
        date_key(CALENDAR.day_of("rental_date")).alias("rental_date_id"),
        date_key(CALENDAR.day_of("return_date")).alias("return_date_id"),
    )


def loans_per_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals and returns per inventory ID."""
    by_inventory = read_tables(spark, data_dir)["rental"].groupBy("inventory_id")
    return by_inventory.agg(
        count("*").alias("loans"), count("return_date").alias("returns")
    )


def loans_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full calendar dimension with each day's rental count."""
    by_day = read_tables(spark, data_dir)["rental"].groupBy(
        CALENDAR.day_of("rental_date").alias("fdate")
    )
    calendar_dim = CALENDAR.dimension(spark)
    daily_counts = calendar_dim.join(by_day.count(), "fdate", "left")
    return daily_counts.select(
        *calendar_dim.columns, zeroifnull("count").alias("loans")
    )


def loans_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals by English month and weekday name, for shift planning."""
    rental_dates = read_tables(spark, data_dir)["rental"].select(
        utc_date("rental_date").alias("fdate")
    )
    by_month_and_weekday = rental_dates.withColumns(day_attributes("fdate")).groupBy(
        "month_name", "dow_name"
    )
    return by_month_and_weekday.agg(count("*").alias("loans"))


def returns_per_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals by the last day of their return month, which is null for open rentals."""
    month_end = last_day(utc_date("return_date")).alias("month_end")
    by_month = read_tables(spark, data_dir)["rental"].groupBy(month_end)
    return by_month.agg(count("*").alias("loans"))

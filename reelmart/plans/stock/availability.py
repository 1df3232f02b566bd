"""Inventory availability. A copy is rented out while it has a rental with no return date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    greatest,
    isnull,
    least,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from reelmart.functions.dates import explode_date_range, utc_date
from reelmart.sources.tables import Tables


def open_rentals(rentals: DataFrame) -> DataFrame:
    return rentals.filter(isnull("return_date"))


def copies_out(rentals: DataFrame) -> DataFrame:
    """Return each rented-out copy with its `open_rentals` count and the latest one's customer."""
    latest_rental = F.max(struct("rental_date", "rental_id", "customer_id"))
    return (
        open_rentals(rentals)
        .groupBy("inventory_id")
        .agg(
            count("*").alias("open_rentals"),
            latest_rental["customer_id"].alias("customer_id"),
        )
    )


def stock_status(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return each copy's open rental count, in-stock flag and current customer, if any."""
    return inventory.join(copies_out(rentals), "inventory_id", "left").select(
        "inventory_id",
        zeroifnull("open_rentals").alias("open_rentals"),
        isnull("open_rentals").alias("in_stock"),
        "customer_id",
    )


def get_film_copies(
    tables: Tables,
    in_stock: bool,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return the copies with the given stock status, optionally filtered by film or store."""
    inventory = tables["inventory"]
    for column, value in (("film_id", film_id), ("store_id", store_id)):
        if value is not None:
            inventory = inventory.filter(col(column) == value)
    rented_ids = open_rentals(tables["rental"]).select("inventory_id").distinct()
    matching_copies = inventory.join(
        rented_ids, "inventory_id", "left_anti" if in_stock else "left_semi"
    )
    return matching_copies.select("film_id", "store_id", "inventory_id")


def compute_daily_stock(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Count each store's rented-out and in-stock copies at the start of each day.

    Rentals are not exploded into one row per day. Each rental interval emits +1 at checkout and -1
    at return, and a running sum per store gives the daily count.
    """
    intervals = _merge_rental_intervals(tables["rental"], first_day, last_day)
    daily_changes = (
        intervals.join(tables["inventory"], "inventory_id")
        .select("store_id", stack(lit(2), "leaves", lit(1), "is_back", lit(-1)))
        .toDF("store_id", "fdate", "change")
        .groupBy("store_id", "fdate")
        .agg(F.sum("change").alias("change"))
    )
    store_totals = (
        tables["inventory"].groupBy("store_id").agg(count("*").alias("copies"))
    )
    store_days = store_totals.withColumn(
        "fdate", explode_date_range(lit(first_day), lit(last_day))
    )
    rented_count = zeroifnull(
        F.sum("change").over(Window.partitionBy("store_id").orderBy("fdate"))
    )
    return (
        store_days.join(daily_changes, ["store_id", "fdate"], "left")
        .select("store_id", "fdate", "copies", rented_count.alias("copies_out"))
        .withColumn("copies_in_stock", col("copies") - col("copies_out"))
    )


def _merge_rental_intervals(
    rentals: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return non-overlapping date intervals [`leaves`, `is_back`) in which a copy is rented out.

    Rentals with the same start day are aggregated first, so a copy has at most one row per day.
    """
    day_after_period = date_add(lit(last_day), 1)
    intervals = rentals.select(
        "inventory_id",
        greatest(_ceil_to_day("rental_date"), lit(first_day)).alias("leaves"),
        least(_ceil_to_day("return_date"), day_after_period).alias("is_back"),
    )
    is_nonempty = col("leaves") < col("is_back")
    window = Window.partitionBy("inventory_id").orderBy("leaves")
    max_prior_end = F.max("is_back").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter(is_nonempty)
        .groupBy("inventory_id", "leaves")
        .agg(F.max("is_back").alias("is_back"))
        .withColumn("leaves", greatest("leaves", max_prior_end))
        .filter(is_nonempty)
    )


def _ceil_to_day(timestamp_col: str) -> Column:
    """Return the first UTC date that starts at or after the timestamp."""
    return date_add(utc_date(timestamp_micros(unix_micros(timestamp_col) - 1)), 1)

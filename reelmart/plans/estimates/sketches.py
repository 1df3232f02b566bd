"""Estimates based on fixed-size sketches that are merged across tasks."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from reelmart.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    month_label,
    utc_month,
)
from reelmart.functions.numbers import floor_div
from reelmart.plans.billing.charges import priced_rentals
from reelmart.plans.stock.loans import join_rentals_to_inventory
from reelmart.sources.tables import Tables

# 2^14 registers give a standard error of 0.8% in about 8 kB.
REGISTER_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_renter_sketches(tables: Tables) -> DataFrame:
    """Compute the rental count and a HyperLogLog sketch of `renters` per store and month."""
    return (
        join_rentals_to_inventory(tables)
        .groupBy("store_id", utc_month("rental_date").alias("month"))
        .agg(
            count("*").alias("rentals"),
            hll_sketch_agg("customer_id", REGISTER_BITS).alias("renters"),
        )
    )


def active_customers(renter_sketches: DataFrame) -> DataFrame:
    """Estimate distinct renters by store and month, with `all` rollups, from the sketches alone."""
    return (
        renter_sketches.cube("store_id", "month")
        .agg(
            F.sum("rentals").alias("rentals"), hll_union_agg("renters").alias("renters")
        )
        .select(
            coalesce(col("store_id").cast("string"), lit("all")).alias("store"),
            coalesce(month_label("month"), lit("all")).alias("rental_month"),
            "rentals",
            hll_sketch_estimate("renters").alias("customers"),
        )
    )


def estimate_rental_time_quantiles(tables: Tables) -> DataFrame:
    """Estimate quantiles of the whole seconds from rental to return, per allowed duration."""
    rental_seconds = floor_div(
        micros_between("rental_date", "return_date"), MICROS_PER_SECOND
    )
    estimates = percentile_approx(
        rental_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        priced_rentals(tables)
        .filter(col("return_date") >= col("rental_date"))
        .groupBy("rental_duration")
        .agg(
            count("*").alias("rentals"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_popular_films(tables: Tables, min_share: float) -> DataFrame:
    """Return films that account for at least `min_share` of all rentals.

    No sketch is needed here. Rentals must be shuffled for the inventory join anyway, and
    pre-aggregating by `inventory_id` leaves few rows, so the estimate is an exact count.
    """
    rental_counts = tables["rental"].groupBy("inventory_id").count()
    films = rental_counts.join(tables["inventory"], "inventory_id").groupBy("film_id")
    films = films.agg(F.sum("count").alias("estimated_rentals"))
    films = films.withColumn(
        "total_rentals", films.select(F.sum("estimated_rentals")).scalar()
    )
    return films.filter(
        col("estimated_rentals") >= col("total_rentals") * Decimal(str(min_share))
    )

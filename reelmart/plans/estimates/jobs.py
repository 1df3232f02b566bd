"""Approximate reports that accept bounded error to keep shuffle size independent of data size."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.estimates import sketches
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import open_output_folder


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a renter sketch per store and month, and estimate all totals from the sketches."""
    renter_sketches = sketches.build_renter_sketches(read_tables(spark, data_dir))
    saved_sketches = open_output_folder(spark, out_dir, "summaries").save(
        "renter_summary", renter_sketches
    )
    return sketches.active_customers(saved_sketches)


def approx_rental_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rental time quantiles per allowed duration, for tuning rental periods."""
    return sketches.estimate_rental_time_quantiles(read_tables(spark, data_dir))


def approx_popular_films(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find films that account for at least `share` of all rentals, with bounded count error."""
    return sketches.find_popular_films(read_tables(spark, data_dir), share)

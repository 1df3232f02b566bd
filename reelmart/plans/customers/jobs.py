"""Reports on customers and staff."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.customers import baskets, behaviour, directory
from reelmart.sources.inputs import read_tables
from reelmart.sources.published import read_csv, write_csv
from reelmart.sources.releases import release
from reelmart.sources.versioned import open_output_folder


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer directory with address, phone, home store and active status."""
    return directory.customer_list(read_tables(spark, data_dir))


def staff_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff directory with address, phone and store."""
    return directory.staff_list(read_tables(spark, data_dir))


def publish_customer_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the customer directory as CSV with a header, then read it back."""
    customers = directory.customer_list(read_tables(spark, data_dir))
    root = open_output_folder(spark, out_dir, "directory").root
    with release(spark, root) as staging:
        write_csv(staging, "customer_list", customers)
    return read_csv(spark, root, "customer_list", customers.schema)


def customer_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-line postal addresses for active customers."""
    return directory.build_mailing_list(read_tables(spark, data_dir))


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or phone number."""
    return directory.find_linked_accounts(read_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time renters."""
    return behaviour.compute_cohort_retention(read_tables(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying customer from 1 to 5 on recency, frequency and spending."""
    return behaviour.compute_rfm_scores(read_tables(spark, data_dir))


def films_rented_together(
    spark: SparkSession, data_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Find pairs of films that customers rent in the same checkout."""
    within = timedelta(seconds=within_seconds)
    return baskets.find_co_rented_films(read_tables(spark, data_dir), within)

"""Revenue reporting jobs. All include duplicate payment rows and refunds, and use exact sums."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.revenue import breakdowns, sales
from reelmart.plans.revenue.snapshot import CategorySnapshot
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import VersionedFolder, open_output_folder


def sales_by_film_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per film category, highest first."""
    return sales.sales_by_film_category(read_tables(spark, data_dir))


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per store, with its location and manager."""
    return sales.sales_by_store(read_tables(spark, data_dir))


def refresh_rental_by_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored snapshot of revenue per category, and return it."""
    snapshot = CategorySnapshot(open_output_folder(spark, out_dir, "snapshot"))
    snapshot.refresh(read_tables(spark, data_dir))
    return snapshot.read()


def rental_by_category(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the latest snapshot of revenue per category. Raises if it has never been refreshed."""
    return CategorySnapshot(VersionedFolder(spark, snapshot_dir)).read()


def top_films_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` films by revenue in each category."""
    return sales.rank_top_films_per_category(read_tables(spark, data_dir), count)


def actor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to actors, both in full and split evenly to avoid double counting."""
    return sales.compute_actor_revenue(read_tables(spark, data_dir))


def film_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each film's never-rented copies and the date it broke even on inventory cost."""
    return sales.compute_film_payback(read_tables(spark, data_dir))


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly payment totals with the category revenue report."""
    return sales.reconcile_revenue(read_tables(spark, data_dir))


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, quarter and year using the calendar dimension."""
    return breakdowns.build_revenue_calendar_rollup(read_tables(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over customer country, store and film rating."""
    return breakdowns.build_revenue_cube(read_tables(spark, data_dir))


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per store, with rolling seven-day and month-to-date totals."""
    return breakdowns.compute_store_revenue_trend(read_tables(spark, data_dir))


def revenue_by_home_store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue to the customer's home store as of the payment time."""
    return breakdowns.aggregate_revenue_by_home_store(read_tables(spark, data_dir))


def staff_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly rentals and payments per employee."""
    return breakdowns.summarize_staff_activity(read_tables(spark, data_dir))

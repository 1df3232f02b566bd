"""Streaming jobs.

Each job streams Parquet files from `<inbox_dir>/<table>`, stores its tables and checkpoints in
`out_dir`, and reads static tables from `data_dir`. It processes the available files and returns the
output table; the next run resumes from the checkpoint. With `every_seconds`, it keeps polling the
inbox at that interval instead.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.billing.rewards import MIN_AMOUNT, MIN_PURCHASES, RewardThresholds
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import VersionedFolder
from reelmart.streaming import customers, payments, rentals
from reelmart.streaming.feed import read_inbox


def stream_payment_ingest(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Parse and deduplicate raw payment lines into a typed table partitioned by month."""
    feed = payments.PaymentLandingFeed(VersionedFolder(spark, out_dir))
    return feed.run(
        read_inbox(spark, inbox_dir, "extract_line", files_per_batch), every_seconds
    )


def stream_fact_payment(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append incoming payments to the fact table, enriched with their inventory item and film."""
    feed = payments.PaymentFactFeed(
        VersionedFolder(spark, out_dir), read_tables(spark, data_dir)
    )
    return feed.run(
        read_inbox(spark, inbox_dir, "payment", files_per_batch), every_seconds
    )


def stream_store_revenue(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily revenue per store, updating past days for late-arriving payments."""
    feed = payments.StoreRevenueFeed(
        VersionedFolder(spark, out_dir), read_tables(spark, data_dir)
    )
    return feed.run(
        read_inbox(spark, inbox_dir, "payment", files_per_batch), every_seconds
    )


def stream_rewards(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str,
    min_purchases: int = MIN_PURCHASES,
    min_amount: Decimal = MIN_AMOUNT,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the list of customers eligible for each month's reward as payments arrive."""
    folder = VersionedFolder(spark, out_dir)
    thresholds = RewardThresholds(min_purchases, min_amount)
    feed = payments.RewardsFeed(folder, read_tables(spark, data_dir), thresholds)
    return feed.run(
        read_inbox(spark, inbox_dir, "payment", files_per_batch), every_seconds
    )


def stream_stock_status(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain each inventory item's availability and renter as rentals and corrections arrive."""
    feed = rentals.StockStatusFeed(
        VersionedFolder(spark, out_dir), read_tables(spark, data_dir)
    )
    return feed.run(
        read_inbox(spark, inbox_dir, "extract_line", files_per_batch), every_seconds
    )


def stream_rental_payment_match(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    within_minutes: int = 60,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Match incoming rentals with incoming payments to flag rentals not paid at the counter."""
    match_window = timedelta(minutes=within_minutes)
    feed = rentals.CounterPaymentFeed(VersionedFolder(spark, out_dir), match_window)
    streams = [
        read_inbox(spark, inbox_dir, name, files_per_batch)
        for name in ("rental", "payment")
    ]
    return feed.run(feed.combine(*streams), every_seconds)


def stream_customer_visits(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Sessionize incoming rentals into customer visits."""
    feed = rentals.VisitFeed(
        VersionedFolder(spark, out_dir), timedelta(minutes=gap_minutes)
    )
    return feed.run(
        read_inbox(spark, inbox_dir, "rental", files_per_batch), every_seconds
    )


def stream_customer_updates(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a replica of the customer table from updates that may arrive out of order."""
    initial_df = read_tables(spark, data_dir)["customer"]
    feed = customers.CustomerReplicaFeed(VersionedFolder(spark, out_dir), initial_df)
    return feed.run(
        read_inbox(spark, inbox_dir, "change_request", files_per_batch), every_seconds
    )

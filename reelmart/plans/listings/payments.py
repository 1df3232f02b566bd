"""Payment listings and totals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, trunc

from reelmart import period
from reelmart.functions.dates import utc_date
from reelmart.functions.numbers import to_money, total
from reelmart.functions.text import full_name
from reelmart.plans.billing import accounts, charges, rewards
from reelmart.plans.warehouse.calendar import day_attributes
from reelmart.sources.inputs import read_tables


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments with the payer's name and film title, excluding unmatched payments."""
    tables = read_tables(spark, data_dir)
    inventory_films = tables["inventory"].join(tables["film"], "film_id")
    rental_titles = (
        tables["rental"]
        .join(inventory_films, "inventory_id")
        .select("rental_id", "title")
    )
    return (
        tables["payment"]
        .join(tables["customer"], "customer_id")
        .join(rental_titles, "rental_id")
        .select(
            "payment_id", "payment_date", full_name().alias("payer"), "title", "amount"
        )
    )


def refunds(
    spark: SparkSession, data_dir: str, up_to: datetime = period.CLOSE
) -> DataFrame:
    """List refunds (negative payments) made at or before `up_to`."""
    payments = read_tables(spark, data_dir)["payment"]
    return payments.filter((col("amount") < 0) & (col("payment_date") <= up_to))


def reward_month_payments(
    spark: SparkSession, data_dir: str, as_of: date = period.REWARDS_DAY
) -> DataFrame:
    """List the payments that count towards the rewards issued on `as_of`."""
    return rewards.rewarded_payments(read_tables(spark, data_dir)["payment"], as_of)


def reward_months_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's last payment date and the month being rewarded on that date."""
    last_payment_date = utc_date(F.max("payment_date"))
    reward_month = trunc(add_months(last_payment_date, -rewards.MONTHS_BACK), "month")
    by_payer = read_tables(spark, data_dir)["payment"].groupBy("customer_id")
    return by_payer.agg(
        last_payment_date.alias("last_paid"), reward_month.alias("rewarded_month")
    )


def regular_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer IDs that meet both reward thresholds across all months combined."""
    return rewards.qualifying_spenders(
        read_tables(spark, data_dir)["payment"], rewards.RewardThresholds()
    )


def total_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sum of all payments, or 0.00 if there are none."""
    return read_tables(spark, data_dir)["payment"].select(
        total("amount").alias("takings")
    )


def takings_per_clerk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by staff ID."""
    by_clerk = read_tables(spark, data_dir)["payment"].groupBy("staff_id")
    return by_clerk.agg(total("amount").alias("takings"))


def takings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day, with numeric date parts; Monday is weekday 0."""
    return _aggregate_revenue_by(
        spark, data_dir, "year", "quarter", "month", "day", "dow"
    )


def takings_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, using the calendar dimension's quarter and month labels."""
    return _aggregate_revenue_by(spark, data_dir, "y-q", "y-m")


def account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers' rental fees and payments as a single ledger."""
    return accounts.ledger(read_tables(spark, data_dir)).drop("overdue")


def open_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unsettled rental's balance: rental fee plus late fee minus payments."""
    settlement = charges.rental_settlement(read_tables(spark, data_dir))
    balance = col("amount_due") - col("amount_paid")
    return settlement.filter(balance != 0).select(
        "rental_id", to_money(balance).alias("open")
    )


def _aggregate_revenue_by(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    payments = read_tables(spark, data_dir)["payment"].withColumn(
        "fdate", utc_date("payment_date")
    )
    grouped = payments.withColumns(day_attributes("fdate")).groupBy(*attributes)
    return grouped.agg(total("amount").alias("takings"))

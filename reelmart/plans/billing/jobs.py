"""Billing report jobs. Each processes all customers or rentals in one batch."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart import period
from reelmart.plans.billing import accounts, charges, rewards
from reelmart.plans.sql_access.balance import register_balance_function
from reelmart.sources.inputs import read_tables


def customer_balance(
    spark: SparkSession,
    data_dir: str,
    effective: datetime = period.HALF_YEAR_CLOSE,
    customer_id: int | None = None,
) -> DataFrame:
    """Compute the balance of one or all customers: rental fees plus late fees minus payments."""
    balances = accounts.customer_balance(read_tables(spark, data_dir), effective)
    return (
        balances
        if customer_id is None
        else balances.filter(col("customer_id") == customer_id)
    )


def balance_at_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's balance at each rental and register `get_customer_balance` for SQL."""
    tables = read_tables(spark, data_dir)
    register_balance_function(spark, tables)
    return accounts.balance_at_rental(tables)


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = period.REWARDS_DAY,
    min_purchases: int = rewards.MIN_PURCHASES,
    min_amount: Decimal = rewards.MIN_AMOUNT,
) -> DataFrame:
    """Find customers whose monthly payments exceeded both thresholds three months before `as_of`."""
    thresholds = rewards.RewardThresholds(min_purchases, min_amount)
    return rewards.rewarded_customers(read_tables(spark, data_dir), as_of, thresholds)


def overdue_rentals(
    spark: SparkSession, data_dir: str, as_of: datetime = period.CLOSE
) -> DataFrame:
    """Compute each overdue rental's late fee, plus the replacement cost if it counts as lost."""
    return charges.overdue_rentals(read_tables(spark, data_dir), as_of)


def monthly_statements(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.LAST_DAY,
) -> DataFrame:
    """Generate a statement for each customer and month in the period."""
    return accounts.monthly_statements(
        read_tables(spark, data_dir), first_day, last_day
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = period.CLOSE
) -> DataFrame:
    """Bucket each customer's unpaid fees by age, applying payments to the oldest first (FIFO)."""
    return accounts.receivables_aging(read_tables(spark, data_dir), as_of)


def rental_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile amounts due against payments to find unpaid and overpaid rentals."""
    return charges.rental_settlement(read_tables(spark, data_dir))


def duplicate_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find payments that are likely duplicate charges for the same rental."""
    payments = read_tables(spark, data_dir)["payment"]
    return charges.duplicate_charges(payments, timedelta(seconds=within_seconds))

"""Loyalty reward eligibility, based on monthly payment count and total spend."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from reelmart.functions.dates import month_end, month_start, in_date_range
from reelmart.functions.numbers import total
from reelmart.sources.tables import Tables

MONTHS_BACK = 3
MIN_PURCHASES = 7
MIN_AMOUNT = Decimal("20.00")


@dataclass(frozen=True)
class RewardThresholds:
    """Exclusive lower bounds for reward eligibility. Zero is rejected as a likely mistake."""

    min_purchases: int = MIN_PURCHASES
    min_amount: Decimal = MIN_AMOUNT

    def __post_init__(self) -> None:
        if self.min_purchases == 0 or self.min_amount == 0:
            raise ValueError("a rewards threshold must not be zero")

    def pays_often(self) -> Column:
        return col("payments") > self.min_purchases

    def pays_much(self) -> Column:
        return col("total_amount") > self.min_amount


def spending_aggregates() -> list[Column]:
    """Return the payment aggregates that `RewardThresholds` checks."""
    return [count("*").alias("payments"), total("amount").alias("total_amount")]


def rewarded_payments(payments: DataFrame, as_of: date) -> DataFrame:
    """Filter payments to the qualifying calendar month, three months before `as_of`."""
    month = month_start(as_of, -MONTHS_BACK)
    return payments.filter(in_date_range("payment_date", month, month_end(month)))


def qualifying_spenders(payments: DataFrame, thresholds: RewardThresholds) -> DataFrame:
    """Return the `spending_aggregates` of each customer id that exceeds both thresholds."""
    by_customer = payments.groupBy("customer_id").agg(*spending_aggregates())
    return by_customer.filter(thresholds.pays_often() & thresholds.pays_much())


def rewarded_customers(
    tables: Tables, as_of: date, thresholds: RewardThresholds
) -> DataFrame:
    """Return the full records of customers who are eligible for the reward."""
    eligible = qualifying_spenders(
        rewarded_payments(tables["payment"], as_of), thresholds
    )
    return tables["customer"].join(eligible, "customer_id", "left_semi")

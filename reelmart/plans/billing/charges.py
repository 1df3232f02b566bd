"""Per-rental charges, payment reconciliation and duplicate charge detection."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from reelmart.functions.dates import (
    MICROS_PER_DAY,
    to_micros,
    micros_between,
    overdue_micros,
    whole_days,
)
from reelmart.functions.numbers import MONEY, to_money
from reelmart.operators.ordered import Groups, max_before
from reelmart.sources.tables import Tables

LATE_FEE_PER_DAY = Decimal("1.00")

# A film counts as lost once it is overdue by more than this multiple of its rental duration.
LOST_AFTER_DURATIONS = 2


def priced_rentals(tables: Tables, how: str = "inner") -> DataFrame:
    """Join rentals to their film's pricing terms. Use `how="left"` to keep unmatched rentals."""
    terms = tables["film"].select(
        "film_id", "rental_rate", "rental_duration", "replacement_cost"
    )
    inventory = (
        tables["inventory"].select("inventory_id", "film_id").join(terms, "film_id")
    )
    return tables["rental"].join(inventory, "inventory_id", how)


def returned_overdue_micros() -> Column:
    """Compute how late a priced rental was returned, in microseconds. Open rentals accrue none."""
    return overdue_micros("rental_date", "return_date", "rental_duration")


def late_fee(overdue: Column) -> Column:
    """Compute the late fee for an overdue duration, charging whole days only."""
    return to_money(whole_days(overdue) * LATE_FEE_PER_DAY)


def amount_due() -> Column:
    """Compute the amount due for a single priced rental: its rental rate plus its late fee."""
    return (col("rental_rate") + late_fee(returned_overdue_micros())).cast(MONEY)


def overdue_rentals(tables: Tables, as_of: datetime) -> DataFrame:
    """Return rentals overdue or returned late by `as_of`, with late fee and replacement charge."""
    allowed_micros = col("rental_duration").cast("long") * MICROS_PER_DAY
    overdue = overdue_micros(
        "rental_date", least("return_date", lit(as_of)), "rental_duration"
    )
    is_lost = overdue > allowed_micros * LOST_AFTER_DURATIONS
    replacement_charge = when(is_lost, col("replacement_cost")).otherwise(
        Decimal("0.00")
    )
    return (
        priced_rentals(tables)
        .filter((col("rental_date") <= as_of) & (overdue > 0))
        .select(
            "rental_id",
            "customer_id",
            "film_id",
            timestamp_micros(unix_micros("rental_date") + allowed_micros).alias(
                "due_date"
            ),
            (isnull("return_date") | (col("return_date") > as_of)).alias("still_out"),
            whole_days(overdue).cast("int").alias("days_overdue"),
            late_fee(overdue).alias("late_fee"),
            replacement_charge.alias("replacement_charge"),
        )
    )


def rental_settlement(tables: Tables) -> DataFrame:
    """Return each rental's amount due, amount paid and settlement status."""
    payment_totals = tables["payment"].groupBy("rental_id")
    payment_totals = payment_totals.agg(
        count("*").alias("payments"),
        F.sum("amount").alias("amount_paid"),
        F.max("payment_date").alias("last_payment"),
    )
    due = col("amount_due")
    paid = col("amount_paid")
    status = (
        when(due.isNull(), "unpriced")
        .when(paid == due, "settled")
        .when(col("payments") == 0, "unpaid")
        .when(paid < due, "underpaid")
        .otherwise("overpaid")
    )
    return (
        priced_rentals(tables, "left")
        .select("rental_id", amount_due().alias("amount_due"))
        .join(payment_totals, "rental_id", "left")
        .withColumns(
            {"payments": zeroifnull("payments"), "amount_paid": to_money(paid)}
        )
        .withColumn("status", status)
    )


def duplicate_charges(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find charges within `max_gap` of a previous one with the same customer, rental and amount."""
    order_by = ["customer_id", "amount", "payment_date", "payment_id"]
    charges = payments.filter(col("amount") > 0).select(
        "payment_id", "payment_date", "customer_id", "rental_id", "amount"
    )
    by_rental = Groups.measure(charges, "rental_id")
    # Exact duplicates sort together and are filtered out below, but range partitioning cannot
    # split them, so deduplicate the skewed groups first.
    unskewed, skewed = by_rental.split(charges)
    charge = struct(*order_by)
    with_previous = by_rental.scan(
        unskewed.union(skewed.distinct()), order_by, previous=max_before(charge)
    )
    return with_previous.filter(
        (col("previous") != charge)
        & (col("previous.customer_id") == col("customer_id"))
        & (col("previous.amount") == col("amount"))
        & (
            micros_between("previous.payment_date", "payment_date")
            <= to_micros(max_gap)
        )
    ).select(*charges.columns, col("previous.payment_id").alias("previous_payment_id"))

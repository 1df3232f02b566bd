"""Customer balances, statements and receivables aging.

Charges and payments are summed separately and combined only at the customer level. Joining payments
to rentals would fan out, counting a rental's fee once per payment.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    when,
)

from reelmart.functions import dates
from reelmart.functions.numbers import to_money, widen_for_sum, total
from reelmart.operators.ordered import Groups, sum_before
from reelmart.operators.rows import union_all
from reelmart.plans.billing.charges import (
    amount_due,
    late_fee,
    priced_rentals,
    returned_overdue_micros,
)
from reelmart.sources.tables import Tables

# Aging report columns, mapped to their inclusive (min, max) age in days.
AGING_BUCKETS = {"due_0_30": (0, 30), "due_31_90": (31, 90), "due_over_90": (91, None)}


def ledger(tables: Tables) -> DataFrame:
    """Union rentals (`fee`, `overdue`) and payments (`paid`) into entries timestamped by `booked`.

    The overdue duration is a decimal because its sum for a shared account can overflow 64 bits.
    """
    rentals = priced_rentals(tables).select(
        "customer_id",
        col("rental_date").alias("booked"),
        widen_for_sum("rental_rate").alias("fee"),
        returned_overdue_micros().cast("decimal(19,0)").alias("overdue"),
    )
    payments = tables["payment"].select(
        "customer_id",
        col("payment_date").alias("booked"),
        widen_for_sum("amount").alias("paid"),
    )
    return union_all([rentals, payments])


def customer_balance(tables: Tables, as_of: datetime) -> DataFrame:
    """Compute each customer's rental fees plus late fees minus payments, through `as_of` inclusive.

    Overdue time is summed before it is truncated to whole days. A return after `as_of` counts
    in full, and no replacement charge is applied.
    """
    entries = ledger(tables).filter(col("booked") <= as_of)
    totals = entries.groupBy("customer_id").agg(*_ledger_sums())
    fees = to_money("fee")
    late_fees = late_fee(col("overdue"))
    paid = to_money("paid")
    return (
        tables["customer"]
        .join(totals, "customer_id", "left")
        .select(
            "customer_id",
            fees.alias("rental_fees"),
            late_fees.alias("late_fees"),
            paid.alias("paid"),
            to_money(fees + late_fees - paid).alias("balance"),
        )
    )


def balance_at_rental(tables: Tables) -> DataFrame:
    """Return each rental with its customer's point-in-time balance, as in `customer_balance`.

    Each rental is unioned into the ledger as a marker row that sorts after entries with the same
    timestamp, so a single running sum yields every balance.
    """
    markers = tables["rental"].select("rental_id", "customer_id", "rental_date")
    running_totals = Groups.measure(_account_rows(tables), "customer_id").scan(
        union_all([ledger(tables), markers.withColumn("booked", col("rental_date"))]),
        ["booked", "rental_id"],
        owed=sum_before(coalesce("fee", -col("paid"))),
        late=sum_before(col("overdue")),
    )
    balance = to_money(col("owed") + late_fee(col("late"))).alias("balance")
    return running_totals.filter(isnotnull("rental_id")).select(
        *markers.columns, balance
    )


def monthly_statements(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Compute the opening balance, charges, payments and closing balance per customer and month.

    Earlier entries are rolled up into the month before the period, so the window processes a fixed
    number of rows per customer.
    """
    prior_month = dates.month_start(first_day, -1)
    period_end = dates.utc_midnight(dates.month_start(last_day, 1))
    booking_month = greatest(dates.utc_month("booked"), lit(prior_month))
    entries = ledger(tables).filter(col("booked") < period_end)
    totals = entries.groupBy("customer_id", booking_month.alias("month")).agg(
        *_ledger_sums()
    )
    months = array(*map(lit, dates.months_in_range(prior_month, last_day)))
    customer_months = tables["customer"].select(
        "customer_id", explode(months).alias("month")
    )

    window = Window.partitionBy("customer_id").orderBy("month")
    fees, paid = (to_money(F.sum(name).over(window)) for name in ("fee", "paid"))
    balance = to_money(fees + late_fee(F.sum("overdue").over(window)) - paid)
    closing = col("closing_balance")
    opening = col("opening_balance")
    return (
        customer_months.join(totals, ["customer_id", "month"], "left")
        .withColumn("closing_balance", balance)
        .withColumn("opening_balance", lag(closing).over(window))
        .filter(col("month") > prior_month)
        .select(
            "customer_id",
            F.last_day("month").alias("month_end"),
            opening,
            to_money(closing - opening + to_money("paid")).alias("charges"),
            to_money("paid").alias("paid"),
            closing,
        )
    )


def receivables_aging(tables: Tables, as_of: datetime) -> DataFrame:
    """Bucket each customer's unpaid charges by age, applying payments to the oldest first (FIFO).

    A customer's total credit is one negative entry with a null date, so it sorts before all
    charges. The running sum after each charge then determines how much of it is unpaid.
    """
    charges = (
        priced_rentals(tables)
        .filter(col("rental_date") <= as_of)
        .select("customer_id", "rental_date", "rental_id", amount_due().alias("amount"))
    )
    credits = (
        tables["payment"].filter(col("payment_date") <= as_of).groupBy("customer_id")
    )
    credits = credits.agg((-total("amount")).alias("amount"))
    amount = col("amount")
    entries = Groups.measure(tables["rental"], "customer_id").scan(
        union_all([charges.filter(amount > 0), credits.filter(amount < 0)]),
        ["rental_date", "rental_id"],
        owed_before=sum_before(amount),
    )
    age = dates.whole_days(dates.micros_between("rental_date", lit(as_of)))

    def sum_unpaid(min_age: int, max_age: int | None) -> Column:
        in_bucket = age >= min_age if max_age is None else age.between(min_age, max_age)
        return total(when(in_bucket, col("unpaid")))

    return (
        entries.withColumn(
            "unpaid", to_money(least(amount, col("owed_before") + amount))
        )
        .filter(col("unpaid") > 0)
        .groupBy("customer_id")
        .agg(
            *[
                sum_unpaid(*bounds).alias(name)
                for name, bounds in AGING_BUCKETS.items()
            ],
            F.min("rental_date").alias("oldest_unpaid"),
        )
    )


def _ledger_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("fee", "overdue", "paid")]


def _account_rows(tables: Tables) -> DataFrame:
    return union_all(
        tables[name].select("customer_id") for name in ("rental", "payment")
    )

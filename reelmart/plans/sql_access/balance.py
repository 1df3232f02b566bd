"""The `get_customer_balance` scalar SQL function: a customer's balance as of a timestamp.

Summing all of a customer's prior entries on every call would be quadratic for a shared account, so
the ledger is pre-aggregated into hierarchical time buckets. A call sums the preceding buckets at
the coarsest level, then the preceding buckets at the next level within its own bucket, and so on
down to its timestamp. Each level is an equi-join that matches a bounded number of rows.
"""

from pyspark.sql import SparkSession

from reelmart.functions.dates import MICROS_PER_DAY
from reelmart.plans.billing.accounts import ledger
from reelmart.plans.billing.charges import LATE_FEE_PER_DAY
from reelmart.sources.tables import Tables

# Buckets span 2**bits microseconds: about 51 days, 5 hours, 1 minute, 0.25 seconds, 1 microsecond.
_BUCKET_BITS = (42, 34, 26, 18, 0)


def register_balance_function(spark: SparkSession, tables: Tables) -> None:
    """Register the function and the `ledger` view it reads. An unknown customer's balance is 0."""
    ledger(tables).createOrReplaceTempView("ledger")
    subqueries = ", ".join(
        map(_build_prior_buckets_subquery, _BUCKET_BITS, (None, *_BUCKET_BITS))
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION balance_of_sums
        (sums ARRAY<STRUCT<owed: DECIMAL(28, 2), overdue: DECIMAL(28, 0)>>) RETURNS DECIMAL(18, 2)
        RETURN {_build_bucket_sum_sql("owed")} + ({_build_bucket_sum_sql("overdue")}) DIV {MICROS_PER_DAY} * {LATE_FEE_PER_DAY}
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION get_customer_balance
        (wanted_customer BIGINT, effective TIMESTAMP) RETURNS DECIMAL(18, 2)
        RETURN balance_of_sums(array({subqueries}))
    """)


def _build_prior_buckets_subquery(bits: int, wider_bits: int | None) -> str:
    """Build a subquery that sums the completed buckets within the call's parent bucket.

    Customer and parent bucket are compared as a single array key. Spark would apply a plain
    `customer_id` predicate only after joining every call's timestamp to every customer's buckets.
    """
    cutoff = "unix_micros(effective) + 1"
    row_parent, cutoff_parent = "0L", "0L"
    if wider_bits:
        row_parent = f"shiftright(slot, {wider_bits - bits})"
        cutoff_parent = f"shiftright({cutoff}, {wider_bits})"
    return f"""(
        SELECT named_struct('owed', sum(owed), 'overdue', sum(overdue))
        FROM (SELECT customer_id, shiftright(unix_micros(booked), {bits}) AS slot,
                     sum(coalesce(fee, -paid)) AS owed, sum(overdue) AS overdue
              FROM ledger GROUP BY ALL)
        WHERE array(customer_id, {row_parent}) = array(wanted_customer, {cutoff_parent})
          AND slot < shiftright({cutoff}, {bits})
    )"""


def _build_bucket_sum_sql(field: str) -> str:
    return " + ".join(
        f"zeroifnull(sums[{level}].{field})" for level in range(len(_BUCKET_BITS))
    )

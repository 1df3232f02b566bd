"""Jobs that expose the reports in SQL and verify that each can be queried."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelmart import period
from reelmart.plans.billing.rewards import MIN_AMOUNT, MIN_PURCHASES
from reelmart.plans.revenue.snapshot import CategorySnapshot
from reelmart.plans.sql_access.publish import VIEWS, register_sql_objects
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import VersionedFolder

# Rebalancing lets Spark split a skewed join when a film/store pair has very many copies.
_FILM_STORE_PAIRS_SQL = (
    "SELECT /*+ REBALANCE */ * FROM (SELECT DISTINCT film_id, store_id FROM inventory)"
)

# For each function, a FROM clause that calls it for every key.
_FUNCTION_CALLS = {
    "inventory_in_stock": "inventory WHERE inventory_in_stock(inventory_id)",
    "inventory_held_by_customer": (
        "inventory WHERE inventory_held_by_customer(inventory_id) IS NOT NULL"
    ),
    "film_in_stock": "shelves JOIN LATERAL film_in_stock(film_id, store_id)",
    "film_not_in_stock": "shelves JOIN LATERAL film_not_in_stock(film_id, store_id)",
    "customer_balance": "customer_balance(:effective) WHERE balance > 0",
    "rewards_report": "rewards_report(:min_purchases, :min_amount, :as_of)",
}

_SNAPSHOT_LAG_SQL = """
    SELECT category, live.total_sales AS live_sales, stored.total_sales AS snapshot_sales,
           (live_sales - zeroifnull(snapshot_sales))::DECIMAL(18, 2) AS unrefreshed_sales
    FROM sales_by_film_category live LEFT JOIN rental_by_category stored USING (category)
"""


def publish_sql_reports(
    spark: SparkSession,
    data_dir: str,
    effective: datetime = period.HALF_YEAR_CLOSE,
    as_of: date = period.REWARDS_DAY,
    min_purchases: int = MIN_PURCHASES,
    min_amount: Decimal = MIN_AMOUNT,
) -> DataFrame:
    """Register the SQL views and business functions, and return the row count of each."""
    register_sql_objects(spark, read_tables(spark, data_dir))
    reports = [(name, "view", name) for name in VIEWS]
    reports += [
        (name, "function", from_clause) for name, from_clause in _FUNCTION_CALLS.items()
    ]
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS report_name, '{kind}' AS report_kind, count(*) AS result_count"
        f" FROM {from_clause}"
        for name, kind, from_clause in reports
    )
    return spark.sql(
        f"WITH shelves AS ({_FILM_STORE_PAIRS_SQL}) {counts_sql}",
        {
            "effective": effective,
            "as_of": as_of,
            "min_purchases": min_purchases,
            "min_amount": min_amount,
        },
    )


def category_snapshot_lag(
    spark: SparkSession, data_dir: str, snapshot_dir: str
) -> DataFrame:
    """Register the stored revenue snapshot for SQL and report how far it lags the live report."""
    return sql(spark, data_dir, _SNAPSHOT_LAG_SQL, snapshot_dir)


def sql(
    spark: SparkSession, data_dir: str, statement: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Run one SQL statement over the source tables, views, functions and revenue snapshot."""
    snapshot = (
        CategorySnapshot(VersionedFolder(spark, snapshot_dir)) if snapshot_dir else None
    )
    register_sql_objects(spark, read_tables(spark, data_dir), snapshot)
    return spark.sql(statement)

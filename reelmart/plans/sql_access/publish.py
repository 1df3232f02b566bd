"""Session-scoped temporary views and SQL functions.

The functions are written in SQL, so Spark inlines them. Calling one for every row of a table is
planned as a join, and execution stays in the JVM.
"""

from pyspark.sql import SparkSession

from reelmart.functions.dates import MICROS_PER_DAY
from reelmart.functions.text import full_name
from reelmart.plans.billing import rewards
from reelmart.plans.billing.charges import LATE_FEE_PER_DAY
from reelmart.plans.catalogue import lists
from reelmart.plans.customers import directory
from reelmart.plans.revenue import sales
from reelmart.plans.revenue.snapshot import CategorySnapshot
from reelmart.plans.sql_access.balance import register_balance_function
from reelmart.plans.stock.availability import copies_out
from reelmart.schema import SOURCE_TABLES
from reelmart.sources.tables import Tables

VIEWS = {
    "actor_info": lists.actor_info,
    "customer_list": directory.customer_list,
    "staff_list": directory.staff_list,
    "film_list": lambda tables: lists.film_list(tables, full_name()),
    "film_list_formatted": lambda tables: lists.film_list(
        tables, lists.formatted_name()
    ),
    "sales_by_film_category": sales.sales_by_film_category,
    "sales_by_store": sales.sales_by_store,
}

# Views the functions depend on besides `ledger`, built from the same plan as the batch jobs.
SUPPORTING_VIEWS = {"copy_out": lambda tables: copies_out(tables["rental"])}

FUNCTIONS = {
    "inventory_in_stock": """
        (wanted_copy BIGINT) RETURNS BOOLEAN
        RETURN NOT EXISTS (SELECT * FROM copy_out WHERE inventory_id = wanted_copy)
    """,
    "inventory_held_by_customer": """
        (wanted_copy BIGINT) RETURNS BIGINT
        RETURN SELECT max(customer_id) FROM copy_out WHERE inventory_id = wanted_copy
    """,
    "film_in_stock": """
        (wanted_film BIGINT, wanted_store BIGINT) RETURNS TABLE (inventory_id BIGINT)
        RETURN SELECT inventory_id FROM inventory ANTI JOIN copy_out USING (inventory_id)
               WHERE film_id = wanted_film AND store_id = wanted_store
    """,
    "film_not_in_stock": """
        (wanted_film BIGINT, wanted_store BIGINT) RETURNS TABLE (inventory_id BIGINT)
        RETURN SELECT inventory_id FROM inventory SEMI JOIN copy_out USING (inventory_id)
               WHERE film_id = wanted_film AND store_id = wanted_store
    """,
    "customer_balance": f"""
        (effective TIMESTAMP, wanted_customer BIGINT DEFAULT NULL)
        RETURNS TABLE (customer_id BIGINT, rental_fees DECIMAL(18, 2), late_fees DECIMAL(18, 2),
                       paid DECIMAL(18, 2), balance DECIMAL(18, 2))
        RETURN SELECT customer_id, zeroifnull(fee) AS fees,
                      zeroifnull(overdue) DIV {MICROS_PER_DAY} * {LATE_FEE_PER_DAY} AS late_fees,
                      zeroifnull(paid) AS received, fees + late_fees - received
               FROM customer LEFT JOIN (
                   SELECT customer_id, sum(fee) AS fee, sum(overdue) AS overdue, sum(paid) AS paid
                   FROM ledger WHERE booked <= effective GROUP BY customer_id
               ) USING (customer_id)
               WHERE wanted_customer IS NULL OR customer_id = wanted_customer
    """,
    "utc_month_start": f"""
        (in_month DATE, months_back INT) RETURNS TIMESTAMP
        RETURN timestamp_micros(
            unix_date(trunc(add_months(in_month, -months_back), 'month')) * {MICROS_PER_DAY})
    """,
    "rewards_report": f"""
        (min_purchases INT, min_amount DECIMAL(18, 2), as_of DATE DEFAULT current_date())
        RETURNS TABLE
        RETURN SELECT * FROM customer SEMI JOIN (
            SELECT customer_id FROM payment
            WHERE if(min_purchases = 0 OR min_amount = 0,
                     raise_error('a rewards threshold must not be zero'),
                     payment_date >= utc_month_start(as_of, {rewards.MONTHS_BACK})
                     AND payment_date < utc_month_start(as_of, {rewards.MONTHS_BACK - 1}))
            GROUP BY customer_id
            HAVING count(*) > min_purchases AND sum(amount) > min_amount
        ) USING (customer_id)
    """,
}


def register_sql_objects(
    spark: SparkSession, tables: Tables, snapshot: CategorySnapshot | None = None
) -> None:
    """Register the source tables, views and functions by name, replacing earlier definitions."""
    for name in SOURCE_TABLES:
        tables[name].createOrReplaceTempView(name)
    for name, build_view in (VIEWS | SUPPORTING_VIEWS).items():
        build_view(tables).createOrReplaceTempView(name)
    if snapshot:
        snapshot.register()
    register_balance_function(spark, tables)
    for name, definition in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")

"""Time-based and multidimensional revenue aggregations."""

from collections import ChainMap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    grouping,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from reelmart.functions.dates import (
    explode_date_range,
    month_label,
    utc_date,
    utc_month,
)
from reelmart.functions.numbers import to_money, total
from reelmart.functions.text import full_name
from reelmart.operators.joins import lookup_attributes
from reelmart.operators.ordered import Groups, max_before
from reelmart.operators.rows import (
    explode_records,
    make_struct,
    union_all,
    with_placeholder,
)
from reelmart.plans.maintenance.requests import new_value, filter_by_kind
from reelmart.plans.revenue.sales import aggregate_sales_by, sales_aggregates
from reelmart.plans.warehouse.calendar import CALENDAR, Calendar
from reelmart.plans.warehouse.geography import enrich_addresses
from reelmart.sources.tables import Tables


def build_revenue_calendar_rollup(
    tables: Tables, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Roll up payments, distinct customers and revenue by month, quarter, year and grand total."""
    payments = tables["payment"].withColumn("fdate", calendar.day_of("payment_date"))
    monthly_sales = (
        payments.join(calendar.dimension(payments.sparkSession), "fdate")
        .groupBy("y-m", "y-q", "year", "customer_id")
        .agg(count("*").alias("payments"), total("amount").alias("total_sales"))
    )
    levels = explode_records(
        make_struct(level="month", period=col("y-m")),
        make_struct(level="quarter", period=col("y-q")),
        make_struct(level="year", period=col("year").cast("string")),
        make_struct(level="total", period="all"),
    )
    sales_by_level = monthly_sales.select(
        levels, "customer_id", "payments", "total_sales"
    )
    return (
        with_placeholder(sales_by_level, level="total", period="all", payments=0)
        .groupBy("level", "period")
        .agg(*sales_aggregates(), count_distinct("customer_id").alias("customers"))
        .select("level", "period", "payments", "customers", "total_sales")
    )


def build_revenue_cube(tables: Tables) -> DataFrame:
    """Build a revenue cube over customer country, inventory store and film rating.

    Sales are pre-aggregated at the finest grain, so the cube does not expand payments eightfold.
    """
    dimensions = ["country", "store_id", "rating"]
    rated_inventory = lookup_attributes(
        tables["inventory"], "film_id", tables["film"].select("film_id", "rating")
    )
    customer_addresses = tables["customer"].join(enrich_addresses(tables), "address_id")
    sales = aggregate_sales_by(
        ChainMap({"inventory": rated_inventory}, tables),
        "store_id",
        "rating",
        how="left",
        customer_id=col("customer_id"),
    )
    grouping_label = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    return (
        lookup_attributes(
            sales, "customer_id", customer_addresses.select("customer_id", "country")
        )
        .groupBy(dimensions)
        .agg(*sales_aggregates())
        .cube(dimensions)
        .agg(
            when(grouping_label == "", "none")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            *sales_aggregates(),
        )
        .select("grouped_by", *dimensions, "payments", "total_sales")
    )


def compute_store_revenue_trend(
    tables: Tables, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return gap-filled daily sales per store, with rolling seven-day and month-to-date totals."""
    payments = tables["payment"].filter(calendar.covers("payment_date"))
    start_date = utc_date(F.min("payment_date"))
    end_date = utc_date(F.max("payment_date"))
    date_bounds = payments.select(make_struct(first=start_date, last=end_date)).scalar()
    date_spine = tables["store"].select("store_id", date_bounds.alias("trade"))
    date_spine = date_spine.withColumn(
        "fdate", explode_date_range(col("trade.first"), col("trade.last"))
    )
    sales = aggregate_sales_by(
        ChainMap({"payment": payments}, tables),
        "store_id",
        fdate=utc_date("payment_date"),
    )
    seven_day_window = (
        Window.partitionBy("store_id").orderBy("fdate").rowsBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("store_id", trunc("fdate", "month")).orderBy(
        "fdate"
    )
    return date_spine.join(sales, ["store_id", "fdate"], "left").select(
        "store_id",
        "fdate",
        to_money("total_sales").alias("sales"),
        to_money(F.sum("total_sales").over(seven_day_window)).alias("sales_7_days"),
        to_money(F.sum("total_sales").over(mtd_window)).alias("month_to_date"),
    )


def aggregate_revenue_by_home_store(tables: Tables) -> DataFrame:
    """Aggregate monthly revenue by the customer's home store as of the payment time.

    Payments and store changes are unioned into one timeline per customer, which avoids joining
    every payment to every change. The customer table's store has a null timestamp and sorts first.
    """
    store_changes = filter_by_kind(tables["change_request"], "update").select(
        "customer_id",
        col("changed_at").alias("at"),
        "change_id",
        new_value("store_id").alias("store_id"),
    )
    store_history = union_all(
        [tables["customer"].select("customer_id", "store_id"), store_changes.dropna()]
    )
    payments = tables["payment"].select(
        "customer_id",
        col("payment_date").alias("at"),
        lit(1).alias("payments"),
        col("amount").alias("total_sales"),
    )
    customer_groups = Groups.measure(
        union_all([store_history, payments]), "customer_id"
    )
    # A timeline cannot be split within a timestamp, so pre-aggregate skewed keys per timestamp.
    regular_payments, skewed_payments = customer_groups.split(payments)
    skewed_payments = skewed_payments.groupBy("customer_id", "at").agg(
        *sales_aggregates()
    )

    is_payment = isnull("store_id")
    timeline = customer_groups.scan(
        union_all([store_history, regular_payments, skewed_payments]),
        ["at", is_payment, "change_id"],
        home=max_before(when(~is_payment, struct("at", "change_id", "store_id"))),
        has_account=max_before(isnull("at")),
    )
    home_store = when(col("has_account"), col("home.store_id"))
    return (
        timeline.filter(is_payment)
        .groupBy(home_store.alias("store_id"), utc_month("at").alias("payment_month"))
        .agg(*sales_aggregates())
        .withColumn("payment_month", month_label("payment_month"))
    )


def summarize_staff_activity(tables: Tables) -> DataFrame:
    """Summarize monthly rentals and payments per employee, aggregating each before the join."""
    join_keys = ["staff_id", "month"]
    rentals = (
        tables["rental"]
        .withColumn("month", utc_month("rental_date"))
        .groupBy(join_keys)
    )
    rentals = rentals.agg(
        count("*").alias("rentals"),
        count_distinct("customer_id").alias("customers_served"),
    )
    payments = (
        tables["payment"]
        .withColumn("month", utc_month("payment_date"))
        .groupBy(join_keys)
    )
    payments = payments.agg(
        count("*").alias("payments"), total("amount").alias("amount_taken")
    )
    count_columns = ["rentals", "customers_served", "payments"]
    return (
        rentals.join(payments, join_keys, "full")
        .join(tables["staff"], "staff_id", "left")
        .fillna(0, subset=count_columns)
        .select(
            "staff_id",
            month_label("month").alias("activity_month"),
            full_name().alias("name"),
            *count_columns,
            to_money("amount_taken").alias("amount_taken"),
        )
    )

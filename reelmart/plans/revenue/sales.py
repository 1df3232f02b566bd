"""Revenue attribution from payments through inventory to films, categories and stores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from reelmart.functions.dates import month_label, utc_date, utc_month
from reelmart.functions.numbers import to_money, total
from reelmart.functions.text import full_name
from reelmart.operators.joins import join_skewed
from reelmart.plans.catalogue.lists import cast_links, film_categories
from reelmart.plans.warehouse.geography import enrich_addresses
from reelmart.sources.tables import Tables


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up `payments` and `total_sales` to a coarser grain."""
    return [
        F.sum("payments").alias("payments"),
        total("total_sales").alias("total_sales"),
    ]


def aggregate_sales_by(
    tables: Tables, *inventory_columns: str, how: str = "inner", **payment_keys: Column
) -> DataFrame:
    """Aggregate `payments` and `total_sales` by inventory columns and payment grouping keys.

    Payments are shuffled only for the two joins. Without `payment_keys`, they are pre-aggregated
    on each join key in that same shuffle, so a hot key reaches the join as one row. With them,
    pre-aggregation would add a shuffle for little gain, so adaptive query execution handles skew.
    With `how="left"`, payments with no matching inventory row are kept.
    """

    def pre_aggregate(df: DataFrame, join_key: str) -> DataFrame:
        return df if payment_keys else df.groupBy(join_key).agg(*sales_aggregates())

    payments = tables["payment"].withColumns(
        {**payment_keys, "payments": lit(1), "total_sales": col("amount")}
    )
    rentals = tables["rental"].select("rental_id", "inventory_id")
    inventory = tables["inventory"].select("inventory_id", *inventory_columns)
    rental_sales = pre_aggregate(payments, "rental_id").join(rentals, "rental_id", how)
    inventory_sales = pre_aggregate(rental_sales, "inventory_id").join(
        inventory, "inventory_id", how
    )
    return inventory_sales.groupBy(*inventory_columns, *payment_keys).agg(
        *sales_aggregates()
    )


def aggregate_sales_by_source_table(
    payment_facts: DataFrame, tables: Tables
) -> DataFrame:
    """Aggregate payments, distinct films and revenue by monthly source table and store."""
    source_table = date_format(utc_date("payment_date"), "'payment_p'yyyy_MM").alias(
        "source_table"
    )
    inventory = tables["inventory"].select("inventory_id", "store_id")
    return (
        payment_facts.join(inventory, "inventory_id", "left")
        .groupBy(source_table, "store_id")
        .agg(
            count("*").alias("payments"),
            count_distinct("film_id").alias("films"),
            total("amount").alias("total_sales"),
        )
    )


def aggregate_film_sales(tables: Tables) -> DataFrame:
    """Return `title` and `total_sales` for each film in the film table that has payments."""
    titles = tables["film"].select("film_id", "title")
    return titles.join(
        aggregate_sales_by(tables, "film_id").drop("payments"), "film_id"
    )


def sales_by_film_category(tables: Tables) -> DataFrame:
    """Return revenue per category name, highest first. Films count in full in each category."""
    return (
        aggregate_film_sales(tables)
        .join(film_categories(tables), "film_id")
        .groupBy("category")
        .agg(total("total_sales").alias("total_sales"))
        .orderBy(desc("total_sales"), "category")
    )


def sales_by_store(tables: Tables) -> DataFrame:
    """Return revenue per store, ordered by country and city.

    Revenue is attributed to the store that owns the inventory, regardless of who took the payment.
    """
    addresses = enrich_addresses(tables, used_by=tables["store"]).filter(
        isnotnull("country")
    )
    managers = tables["staff"].select(
        col("staff_id").alias("manager_staff_id"), full_name().alias("manager")
    )
    stores = (
        tables["store"].join(addresses, "address_id").join(managers, "manager_staff_id")
    )
    return (
        aggregate_sales_by(tables, "store_id")
        .join(stores, "store_id")
        .orderBy("country", "city", "store_id")
        .select(
            concat_ws(",", "city", "country").alias("store"), "manager", "total_sales"
        )
    )


def rank_top_films_per_category(tables: Tables, top_n: int) -> DataFrame:
    """Return the top N films by revenue per category. Each task applies the limit pre-shuffle."""
    rank_window = Window.partitionBy("category_id").orderBy(
        desc("total_sales"), "film_id"
    )
    return (
        aggregate_film_sales(tables)
        .join(film_categories(tables), "film_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("category_id", "category", "place", "film_id", "title", "total_sales")
    )


def compute_actor_revenue(tables: Tables) -> DataFrame:
    """Compute each actor's film revenue, both in full and split evenly across each film's cast."""
    film_actors = cast_links(tables)
    film_stats = film_actors.groupBy("film_id").agg(count("*").alias("cast_size"))
    film_stats = film_stats.join(
        aggregate_sales_by(tables, "film_id"), "film_id", "left"
    )
    actor_sales = join_skewed(film_actors, film_stats, ["film_id"]).groupBy("actor_id")
    actor_sales = actor_sales.agg(
        count("*").alias("films"),
        F.sum("total_sales").alias("full_sales"),
        F.sum(col("total_sales").cast("double") / col("cast_size")).alias(
            "shared_sales"
        ),
    )
    return (
        tables["actor"]
        .join(actor_sales, "actor_id", "left")
        .select(
            "actor_id",
            "films",
            to_money("full_sales").alias("full_sales"),
            "shared_sales",
        )
        .fillna({"films": 0, "shared_sales": 0.0})
    )


def compute_film_payback(tables: Tables) -> DataFrame:
    """Return each film's total and never-rented copies, stock cost, revenue and break-even date."""
    rented_ids = (
        tables["rental"]
        .select("inventory_id")
        .distinct()
        .withColumn("rented", lit(True))
    )
    copy_counts = (
        tables["inventory"].join(rented_ids, "inventory_id", "left").groupBy("film_id")
    )
    copy_counts = copy_counts.agg(
        count("*").alias("copies"), count_if(isnull("rented")).alias("idle_copies")
    )
    stock = (
        tables["film"]
        .join(copy_counts, "film_id", "left")
        .fillna({"copies": 0, "idle_copies": 0})
    )
    stock = stock.withColumn(
        "stock_cost", to_money(col("copies") * col("replacement_cost"))
    )

    # Each film's window partition has at most one row per day, regardless of payment volume.
    running_total = F.sum("total_sales").over(
        Window.partitionBy("film_id").orderBy("day")
    )
    daily_sales = aggregate_sales_by(
        tables, "film_id", day=utc_date("payment_date")
    ).withColumn("so_far", running_total)
    break_even_date = when(col("so_far") >= col("stock_cost"), col("day"))
    return (
        stock.join(daily_sales, "film_id", "left")
        .groupBy("film_id", "copies", "idle_copies", "stock_cost")
        .agg(
            total("total_sales").alias("total_sales"),
            F.min(break_even_date).alias("payback_date"),
        )
    )


def reconcile_revenue(tables: Tables) -> DataFrame:
    """Reconcile monthly payment totals with the category report, itemizing the differences."""
    category_counts = (
        film_categories(tables).groupBy("film_id").agg(count("*").alias("links"))
    )
    films = (
        tables["film"]
        .select("film_id")
        .join(category_counts, "film_id", "left")
        .fillna({"links": 0})
    )
    inventory = join_skewed(tables["inventory"], films, ["film_id"]).select(
        "inventory_id", "links"
    )
    rentals = tables["rental"].join(inventory, "inventory_id", "left")
    rentals = rentals.select("rental_id", "links", lit(True).alias("has_rental"))

    amount = col("amount")
    num_categories = col("links")
    metrics = {
        "total_amount": amount,
        "no_rental": when(isnull("has_rental"), amount),
        "no_film": when(col("has_rental") & num_categories.isNull(), amount),
        "no_category": when(num_categories == 0, amount),
        "counted_again": when(num_categories > 1, amount * (num_categories - 1)),
        "category_sales": amount * num_categories,
    }
    return (
        tables["payment"]
        .join(rentals, "rental_id", "left")
        .groupBy(utc_month("payment_date").alias("month"), "has_rental", "links")
        .agg(total("amount").alias("amount"))
        .groupBy(month_label("month").alias("payment_month"))
        .agg(*[total(expr).alias(name) for name, expr in metrics.items()])
    )

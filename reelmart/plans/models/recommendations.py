"""Film recommendations based on what similar customers rented.

Each customer belongs to three audiences: all customers, their home store, and a taste cluster
learned from the rental history. A film's score is its highest share of rentals in any of them.

Films are ranked once per audience. For a customer who has seen n films, the top k unseen films are
within the first n + k of each ranking. The result is therefore the exact top k over the whole
catalogue, at a cost that scales with the history size rather than with customers times films.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    col,
    concat,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    row_number,
)

from reelmart.operators.joins import join_skewed
from reelmart.operators.ordered import Groups
from reelmart.operators.rows import replicate_rows
from reelmart.plans.billing.charges import priced_rentals
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables

NUM_TASTE_CLUSTERS = 24

# Pseudocount added to the observed and expected renter counts to smooth a film's lift in a cluster.
PRIOR_RENTERS = 5


def recommend_films(tables: Tables, before: datetime, count: int) -> DataFrame:
    """Return the top `count` unseen films for each customer with rentals earlier than `before`."""
    history = materialize(
        priced_rentals(tables)
        .filter(col("rental_date") < before)
        .select("customer_id", "film_id")
        .distinct()
        .join(tables["customer"].select("customer_id", "store_id"), "customer_id")
    )
    store_label = concat(lit("store "), "store_id")
    taste_label = concat(lit("taste "), "taste")
    audience = explode(array_compact(array(lit("everyone"), store_label, taste_label)))
    members = _cluster_customers_by_taste(history).select(
        "customer_id", "seen", audience.alias("audience")
    )
    members = materialize(members)
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "film_id")
    # Spark underestimates the replicated rows' size and might broadcast them in an inner join.
    return (
        replicate_rows(members, col("seen") + count, "rank")
        .join(_rank_films_by_audience(history, members), ["audience", "rank"], "left")
        .groupBy("customer_id", "film_id")
        .agg(F.max("share").alias("score"))
        .filter(isnotnull("score"))
        .join(history, ["customer_id", "film_id"], "left_anti")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select("customer_id", "place", "film_id", "score")
    )


def _cluster_customers_by_taste(history: DataFrame) -> DataFrame:
    """Return each customer's `taste` cluster and the number of films they have `seen`.

    Clusters are seeded with the renters of the most popular films. Each customer is then assigned
    to the cluster with the highest total log lift (observed over expected renters) across their
    films. `taste` is null if no seed cluster rented any of those films.
    """
    film_popularity = (
        history.groupBy("film_id").count().orderBy(desc("count"), "film_id")
    )
    seed_film_ids = [
        row.film_id for row in film_popularity.limit(NUM_TASTE_CLUSTERS).collect()
    ]
    seed_index = (
        array_position(lit(seed_film_ids).cast("array<bigint>"), col("film_id")) - 1
    )
    initial_clusters = history.filter(seed_index >= 0).groupBy("customer_id")
    initial_clusters = initial_clusters.agg(F.max(seed_index).alias("start"))

    cluster_columns = [f"group_{i}" for i in range(NUM_TASTE_CLUSTERS)]
    cluster_counts = [
        count_if(col("start") == i).alias(name)
        for i, name in enumerate(cluster_columns)
    ]
    renter_counts = join_skewed(history, initial_clusters, ["customer_id"]).groupBy(
        "film_id"
    )
    renter_counts = materialize(
        renter_counts.agg(F.count("*").alias("renters"), *cluster_counts)
    )
    *cluster_totals, grand_total = (
        renter_counts.groupBy().sum(*cluster_columns, "renters").fillna(1).first()
    )

    def compute_log_lift(column: str, cluster_total: int) -> Column:
        expected = col("renters") * (cluster_total / grand_total)
        return log((col(column) + PRIOR_RENTERS) / (expected + PRIOR_RENTERS)).alias(
            column
        )

    cluster_scores = array(*map(F.sum, cluster_columns))
    best_cluster = array_position(cluster_scores, array_max(cluster_scores))
    return (
        history.join(
            renter_counts.select(
                "film_id", *map(compute_log_lift, cluster_columns, cluster_totals)
            ),
            "film_id",
            "left",
        )
        .groupBy("customer_id", "store_id")
        .agg(best_cluster.alias("taste"), F.count("*").alias("seen"))
    )


def _rank_films_by_audience(history: DataFrame, members: DataFrame) -> DataFrame:
    """Return each film's `rank` and rental `share` within each audience.

    A single renter is not enough evidence, so `share` uses the renter count minus one.
    """
    by_film = history.join(members, "customer_id").groupBy("audience", "film_id")
    renter_counts = materialize(by_film.count())
    audience_totals = renter_counts.groupBy("audience").agg(
        F.sum("count").alias("loans")
    )
    audiences = Groups.measure(renter_counts, "audience")
    ranked = audiences.number(renter_counts, [desc("count"), "film_id"], "rank")
    share = (col("count") - 1) / col("loans")
    return join_skewed(ranked, audience_totals, ["audience"]).withColumn("share", share)

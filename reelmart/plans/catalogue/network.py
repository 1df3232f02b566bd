"""Metrics on the co-star graph, where two actors are neighbours if they appear in the same film."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, zeroifnull

from reelmart.operators import memberships
from reelmart.plans.catalogue.lists import cast_links
from reelmart.session import run_concurrently
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables


def compute_actor_distances(tables: Tables) -> DataFrame:
    """Compute each actor's BFS distance and predecessor from the actor with the most films."""
    casts = materialize(cast_links(tables).toDF("member", "group"))
    actors = tables["actor"].select(col("actor_id").alias("member"))
    film_counts = actors.join(casts.groupBy("member").count(), "member", "left")
    top_actor = film_counts.orderBy(desc("count"), "member").limit(1)
    return actors.join(
        memberships.shortest_distances(casts, top_actor), "member", "left"
    ).select(
        col("member").alias("actor_id"), "distance", col("via").alias("via_actor_id")
    )


def compute_actor_pagerank(
    tables: Tables, iterations: int, damping: float
) -> DataFrame:
    """Compute each actor's co-star count and PageRank, weighting edges by shared films."""
    actors = tables["actor"].select(col("actor_id").alias("member"))
    casts = materialize(
        memberships.with_group_size(cast_links(tables).toDF("member", "group"))
    )
    scores, co_stars = run_concurrently(
        actors.sparkSession,
        [
            lambda: memberships.page_rank(actors, casts, iterations, damping),
            lambda: materialize(memberships.neighbour_counts(casts)),
        ],
    )
    return scores.join(co_stars, "member", "left").select(
        col("member").alias("actor_id"),
        zeroifnull("neighbours").alias("co_stars"),
        col("score").alias("influence"),
    )

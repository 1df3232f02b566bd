"""Catalogue listings by film and by actor.

Lists of names and titles are never truncated, so the largest cast and the longest filmography
must each fit in a single row. They are aggregated from ids and short strings only, then joined to
the wide film rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    sort_array,
    transform,
    zeroifnull,
)

from reelmart.functions.text import LIST_SEPARATOR, capitalize, group_concat
from reelmart.operators.joins import join_skewed
from reelmart.sources.tables import Tables


def film_categories(tables: Tables) -> DataFrame:
    """Return `film_id`, `category_id` and the `category` name for links to existing categories."""
    names = tables["category"].select("category_id", col("name").alias("category"))
    links = tables["film_category"].join(names, "category_id")
    return links.select("film_id", "category_id", "category")


def cast_links(tables: Tables) -> DataFrame:
    """Return the (`actor_id`, `film_id`) pairs that reference an existing actor."""
    links = tables["film_actor"].join(tables["actor"], "actor_id", "left_semi")
    return links.select("actor_id", "film_id")


def formatted_name() -> Column:
    """First and last name, each capitalised, with no space between them: `AnnLee-smith`."""
    return concat(capitalize("first_name"), capitalize("last_name"))


def film_list(tables: Tables, actor_name: Column) -> DataFrame:
    """Return one row per film and category name, with the cast as a single string.

    Films without a cast are excluded. If a film is linked to several categories with the same
    name, each actor is listed once per link.
    """
    names = tables["actor"].select("actor_id", actor_name.alias("name"))
    casts = tables["film_actor"].join(names, "actor_id").groupBy("film_id")
    casts = casts.agg(sort_array(collect_list("name")).alias("names"))
    categories = film_categories(tables).groupBy("film_id", "category").count()
    link_count = col("count").cast("int")
    repeated_names = flatten(
        transform("names", lambda name: array_repeat(name, link_count))
    )
    return (
        tables["film"]
        .join(casts, "film_id")
        .join(categories, "film_id")
        .select(
            col("film_id").alias("fid"),
            "title",
            "description",
            "category",
            col("rental_rate").alias("price"),
            "length",
            "rating",
            array_join(repeated_names, LIST_SEPARATOR).alias("actors"),
        )
    )


def titles_by_actor_and_category(tables: Tables) -> DataFrame:
    """Concatenate the sorted film `titles` for each linked actor and category."""
    films = (
        tables["film"]
        .select("film_id", "title")
        .join(film_categories(tables), "film_id")
    )
    credits = join_skewed(tables["film_actor"], films, ["film_id"])
    return credits.groupBy("actor_id", "category_id", "category").agg(
        group_concat("title").alias("titles")
    )


def actor_info(tables: Tables) -> DataFrame:
    """List each actor's films by category, e.g. `Frontier: A, B, Heist: A`, or null if none."""
    entry = concat("category", lit(": "), "titles")
    info = titles_by_actor_and_category(tables).groupBy("actor_id")
    info = info.agg(group_concat(entry, distinct=True).alias("film_info"))
    return tables["actor"].drop("last_update").join(info, "actor_id", "left")


def compute_special_feature_demand(tables: Tables) -> DataFrame:
    """Count films, copies and rentals per special feature, aggregating by film before exploding."""
    rental_counts = (
        tables["rental"].groupBy("inventory_id").agg(count("*").alias("rentals"))
    )
    demand = (
        tables["inventory"]
        .join(rental_counts, "inventory_id", "left")
        .groupBy("film_id")
    )
    demand = demand.agg(count("*").alias("copies"), F.sum("rentals").alias("rentals"))
    return (
        tables["film"]
        .join(demand, "film_id", "left")
        .withColumn("feature", explode(array_distinct("special_features")))
        .filter(isnotnull("feature"))
        .groupBy("feature")
        .agg(
            count("*").alias("films"),
            zeroifnull(F.sum("copies")).alias("copies"),
            zeroifnull(F.sum("rentals")).alias("rentals"),
        )
    )

"""Film and actor listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, try_divide

from reelmart.functions.fields import format_array_literal
from reelmart.functions.text import full_name, group_concat
from reelmart.operators.joins import join_skewed
from reelmart.operators.rows import union_all
from reelmart.plans.catalogue import lists
from reelmart.plans.revenue.sales import aggregate_film_sales
from reelmart.plans.warehouse.dimensions import get_actor_names, collect_cast_names
from reelmart.sources.inputs import read_tables


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each film's rental rate, rental duration and replacement cost for use at checkout."""
    films = read_tables(spark, data_dir)["film"]
    return films.select(
        "title", "film_id", "rental_rate", "rental_duration", "replacement_cost"
    )


def price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's daily rate and the rentals needed to cover its replacement cost."""
    rate = col("rental_rate").cast("double")
    return read_tables(spark, data_dir)["film"].select(
        "film_id",
        try_divide(rate, "rental_duration").alias("price per day"),
        try_divide("replacement_cost", rate).alias("break-even loans"),
    )


def feature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's special features as an array and as a database array literal."""
    array_literal = format_array_literal(col("special_features")).alias("as_text")
    return read_tables(spark, data_dir)["film"].select(
        "film_id", "special_features", array_literal
    )


def films_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films that have payments, in descending order of revenue."""
    return aggregate_film_sales(read_tables(spark, data_dir)).orderBy(
        desc("total_sales"), "film_id"
    )


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film-actor link, or one row with a null actor for a film with no cast."""
    tables = read_tables(spark, data_dir)
    films = tables["film"].select("film_id", "title")
    film_actors = tables["film_actor"]
    # Avoid a single outer join: skew from a huge cast on its nullable side could not be split.
    films_with_cast = films.join(film_actors.drop("last_update"), "film_id")
    films_without_cast = films.join(
        film_actors.select("film_id").distinct(), "film_id", "left_anti"
    )
    return (
        union_all([films_with_cast, films_without_cast])
        .join(tables["actor"], "actor_id", "left")
        .select("film_id", "title", "actor_id", full_name().alias("actor"))
    )


def category_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category's films and their actors, excluding films with no category or no cast."""
    tables = read_tables(spark, data_dir)
    films = lists.film_categories(tables).join(
        tables["film"].select("film_id", "title"), "film_id"
    )
    return (
        join_skewed(tables["film_actor"], films, ["film_id"])
        .join(tables["actor"], "actor_id")
        .select("category", "film_id", "title", full_name().alias("actor"))
    )


def film_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct actor names for each film ID that has a cast."""
    return collect_cast_names(read_tables(spark, data_dir))


def film_shelf_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the category names for each film ID into one string."""
    film_categories = lists.film_categories(read_tables(spark, data_dir))
    return film_categories.groupBy("film_id").agg(
        group_concat("category").alias("categories")
    )


def actor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actor names, plus the placeholder row for references to unknown actors."""
    return get_actor_names(read_tables(spark, data_dir))


def actor_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actor's name as the formatted catalogue writes it, such as `AnnLee-smith`."""
    actors = read_tables(spark, data_dir)["actor"]
    return actors.select("actor_id", lists.formatted_name().alias("name"))


def actor_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each actor's titles by category; an actor with no titles gets one row with nulls."""
    tables = read_tables(spark, data_dir)
    titles = lists.titles_by_actor_and_category(tables)
    return tables["actor"].select("actor_id").join(titles, "actor_id", "left")


def actor_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the distinct categories of each actor's films into one string."""
    tables = read_tables(spark, data_dir)
    cast_categories = lists.cast_links(tables).join(
        lists.film_categories(tables), "film_id"
    )
    category_names = group_concat("category", distinct=True)
    return cast_categories.groupBy("actor_id").agg(category_names.alias("categories"))

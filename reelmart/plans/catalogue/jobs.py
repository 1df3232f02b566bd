"""Film and actor catalogue jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.text import full_name
from reelmart.plans.catalogue import lists, network, search, tsvector
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import open_output_folder

DEFAULT_SEARCH_QUERIES = (
    "vault alarm",
    "ghosts",
    "sheriff canyon cattle",
    "Stubborn tailor",
)


def actor_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each actor's films, grouped by category, as a single string."""
    return lists.actor_info(read_tables(spark, data_dir))


def film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films by category, with the price and the full cast as a single string."""
    return lists.film_list(read_tables(spark, data_dir), full_name())


def film_list_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films by category, with capitalised actor names."""
    return lists.film_list(read_tables(spark, data_dir), lists.formatted_name())


def special_feature_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalogue size with rental demand for each special feature."""
    return lists.compute_special_feature_demand(read_tables(spark, data_dir))


def fulltext_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_words: Sequence[str] = search.STOP_WORDS,
) -> DataFrame:
    """Write each film's stemmed English search terms with their positions."""
    terms = search.extract_search_terms(
        read_tables(spark, data_dir)["film"], stop_words
    )
    return open_output_folder(spark, out_dir, "search").save("film_term", terms)


def fulltext_database_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each film's `fulltext` to match PostgreSQL, flagging values truncated by its limits."""
    films = tsvector.with_database_fulltext(read_tables(spark, data_dir)["film"])
    return films.select("film_id", "fulltext", "is_clipped")


def film_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = DEFAULT_SEARCH_QUERIES
) -> DataFrame:
    """Run a batch of keyword queries against the catalogue and rank the matches by relevance."""
    return search.search_films(read_tables(spark, data_dir)["film"], searches)


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films."""
    return network.compute_actor_distances(read_tables(spark, data_dir))


def actor_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score actors by their PageRank in the co-star graph."""
    return network.compute_actor_pagerank(
        read_tables(spark, data_dir), iterations, damping
    )

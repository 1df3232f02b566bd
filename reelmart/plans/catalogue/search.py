"""Search term extraction and keyword search over full film titles and descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    lower,
    posexplode,
    size,
    sort_array,
    transform,
)

from reelmart.functions.stemming import stem
from reelmart.functions.text import words
from reelmart.operators.ordered import Groups
from reelmart.operators.rows import literal_rows, explode_records, make_struct
from reelmart.sources.folders import materialize

# Default English stop words, excluded from the extracted search terms.
STOP_WORDS = tuple(
    "a an and as at by for from in is it of on or s the to under with".split()
)


def extract_search_terms(
    films: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return each film's `lexeme`s with their 1-based `positions` in the title and description.

    Stop words are dropped but still occupy a position. Only tokens made up of a-z are stemmed.
    """
    text = concat_ws(" ", "title", "description")
    tokens = (
        repartition_texts_by_film(films)
        .select("film_id", posexplode(words(text)))
        .select(
            "film_id", lower("col").alias("word"), (col("pos") + 1).alias("position")
        )
        .filter(~col("word").isin(list(stop_words)))
    )
    return collect_lexeme_positions(tokens, stemmed=r"\A[a-z]+\z")


def repartition_texts_by_film(films: DataFrame) -> DataFrame:
    """Repartition titles and descriptions by film before they are exploded into tokens.

    This balances tokenization across tasks and avoids shuffling the tokens when grouping by film.
    """
    return films.select("film_id", "title", "description").repartition("film_id")


def collect_lexeme_positions(tokens: DataFrame, stemmed: str) -> DataFrame:
    """Aggregate (`film_id`, `word`, `position`) rows into sorted positions per film and lexeme.

    Each distinct word matching the `stemmed` regex is stemmed once. The vocabulary is materialized
    first so that Spark broadcasts it when small, which avoids shuffling the tokens by word.
    """
    vocabulary = tokens.select("word").filter(col("word").rlike(stemmed)).distinct()
    stems = materialize(vocabulary.select("word", stem("word").alias("stem")))
    return (
        tokens.join(stems, "word", "left")
        .groupBy("film_id", coalesce("stem", "word").alias("lexeme"))
        .agg(sort_array(collect_set("position")).alias("positions"))
    )


def search_films(
    films: DataFrame, queries: Sequence[str], title_weight: int = 2
) -> DataFrame:
    """Return the films that contain every term of a query, ranked by weighted term frequency.

    All queries run in one scan, and tokens that match no query are dropped before any shuffle.
    """
    if not queries:
        raise ValueError("give at least one search")
    tokens = array_distinct(transform(words("search_text"), lower))
    terms = literal_rows(
        films.sparkSession, [{"search_text": query} for query in set(queries)]
    )
    terms = terms.select(
        "*", size(tokens).alias("needed"), explode(tokens).alias("word")
    )
    fields = explode_records(
        make_struct(text=col("title"), weight=title_weight),
        make_struct(text=col("description"), weight=1),
    )
    matches = materialize(
        films.select("film_id", "title", fields)
        .select("film_id", "title", "weight", explode(words("text")).alias("word"))
        .withColumn("word", lower("word"))
        .join(terms, "word")
        .groupBy("search_text", "needed", "film_id", "title")
        .agg(F.sum("weight").alias("score"), size(collect_set("word")).alias("found"))
        .filter(col("found") == col("needed"))
        .select("search_text", "film_id", "title", "score")
    )
    by_query = Groups.measure(matches, "search_text")
    return by_query.number(matches, [desc("score"), "film_id"], "place")

"""Naive Bayes classifier that suggests a film's category from its title and description.

The model is a table with one row per term in the training set, and films are scored by joining
against it. The vocabulary size is therefore unbounded and no terms are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    element_at,
    explode,
    isnull,
    lit,
    log1p,
    lower,
    size,
    when,
    zeroifnull,
)

from reelmart.functions.text import words
from reelmart.plans.catalogue.lists import film_categories
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables

# Additive smoothing: the pseudocount for each term in each category, scaled by category size.
# This limits the influence of rare terms such as names.
PRIOR_FILMS_PER_WORD = 1.0

# Labelled films whose ID is a multiple of this value are held out for evaluation.
HOLD_OUT_EVERY = 5

PREDICTION_COLUMN = "suggested_category"


def suggest_categories(tables: Tables) -> DataFrame:
    """Return each film's `suggested_category` and `role` (`train`, `test` or `unlabelled`).

    Terms are deduplicated per film so that a very long description does not outweigh other films.
    """
    labels = film_categories(tables).groupBy("film_id")
    labels = labels.agg(collect_set("category").alias("labels"))
    role = (
        when(isnull("labels"), "unlabelled")
        .when(col("film_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    terms = array_distinct(words(lower(concat_ws(" ", "title", "description"))))
    films = tables["film"].join(labels, "film_id", "left")
    films = materialize(
        films.select("film_id", "labels", role.alias("role"), terms.alias("terms"))
    )

    train_df = films.filter(col("role") == "train").withColumn(
        "name", explode("labels")
    )
    category_sizes = train_df.groupBy("name").agg(
        F.count("*").alias("films"), F.sum(size("terms"))
    )
    categories = category_sizes.orderBy(desc("films"), "name").collect()
    if not categories:
        return films.select(
            "film_id", "role", lit(None).cast("string").alias(PREDICTION_COLUMN)
        )

    names, film_counts, term_counts = zip(*categories)
    log_likelihoods = (
        films.select("film_id", explode("terms").alias("term"))
        .join(_compute_term_log_likelihoods(train_df, names, term_counts), "term")
        .groupBy("film_id")
        .agg(array(*[F.sum(col("gains")[i]) for i in range(len(names))]).alias("gains"))
    )
    scores = array(
        *[
            zeroifnull(col("gains")[i]) + math.log(count)
            for i, count in enumerate(film_counts)
        ]
    )
    best_position = array_position(scores, array_max(scores)).cast("int")
    return films.join(log_likelihoods, "film_id", "left").select(
        "film_id",
        "role",
        element_at(lit(list(names)), best_position).alias(PREDICTION_COLUMN),
    )


def _compute_term_log_likelihoods(
    train_df: DataFrame, names: Sequence[str], term_counts: Sequence[int]
) -> DataFrame:
    """Return each `term` with its per-category log-likelihoods as `gains`, up to a constant."""
    mean_term_count = (sum(term_counts) + len(names)) / len(names)
    log_likelihoods = [
        log1p(
            count_if(col("name") == name)
            * mean_term_count
            / (count + 1)
            / PRIOR_FILMS_PER_WORD
        )
        for name, count in zip(names, term_counts)
    ]
    by_term = train_df.select("name", explode("terms").alias("term")).groupBy("term")
    return materialize(by_term.agg(array(*log_likelihoods).alias("gains")))

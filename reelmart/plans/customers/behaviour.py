"""Cohort retention and RFM (recency, frequency, monetary) scoring."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    explode,
    lit,
    months_between,
    unix_micros,
    when,
)

from reelmart.functions.dates import month_label, utc_month
from reelmart.functions.numbers import total
from reelmart.operators.ordered import Groups, sum_before
from reelmart.operators.rows import explode_records, make_struct
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables

SCORE_LEVELS = 5


def compute_cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first rental month."""
    month = utc_month("rental_date")
    active_months = (
        tables["rental"].groupBy("customer_id").agg(collect_set(month).alias("months"))
    )
    cohort_counts = (
        active_months.join(tables["customer"], "customer_id", "left_semi")
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    # Every customer is active in their cohort's first month, so the max count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_counts.select(
        month_label("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def compute_rfm_scores(tables: Tables) -> DataFrame:
    """Assign each paying customer a quintile score (1 to 5) for recency, frequency and spend.

    Scores are exact, and ties get the same score. Only the twelve quintile boundaries are
    computed up front; customers are then scored against them in a single scan.
    """
    payers = tables["payment"].groupBy("customer_id")
    payers = payers.agg(
        F.max("payment_date").alias("last_payment"),
        count("*").alias("payments"),
        total("amount").alias("spent"),
    )
    payers = materialize(payers.join(tables["customer"], "customer_id", "left_semi"))
    measures = {
        "recency_score": unix_micros("last_payment"),
        "frequency_score": col("payments"),
        "spend_score": (col("spent") * 100).cast("long"),
    }
    boundaries = _compute_quintile_boundaries(payers, measures)
    return payers.withColumns(
        {
            name: sum(
                (
                    (value > boundary).cast("int")
                    for boundary in boundaries.get(name, [])
                ),
                lit(1),
            )
            for name, value in measures.items()
        }
    )


def _compute_quintile_boundaries(
    df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Return the exact discrete 20th, 40th, 60th and 80th percentiles of each measure."""
    row_count = df.count()
    unpivoted = explode_records(
        *[make_struct(measure=name, value=value) for name, value in measures.items()]
    )
    value_counts = df.select(unpivoted).groupBy("measure", "value").count()
    by_measure = Groups.of_size("measure", list(measures), row_count)
    ranked = by_measure.scan(value_counts, ["value"], smaller=sum_before(col("count")))
    scaled_cumulative_count = (col("smaller") + col("count")) * SCORE_LEVELS
    boundaries = [
        F.min(when(scaled_cumulative_count >= level * row_count, col("value")))
        for level in range(1, SCORE_LEVELS)
    ]
    return dict(ranked.groupBy("measure").agg(array(*boundaries)).collect())

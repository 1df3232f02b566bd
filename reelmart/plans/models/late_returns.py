"""Late return prediction using a logistic model with per-customer effects.

Baseline odds come from all rentals with the same allowed duration and weekday. Each customer's
history then adjusts them by one Newton step of ridge regression, so a short history has little
effect and a new customer gets the baseline. Fitting takes two aggregations and no iteration.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    isnotnull,
    weekday,
    when,
    zeroifnull,
)

from reelmart.functions.dates import utc_date
from reelmart.operators.joins import join_skewed
from reelmart.plans.billing.charges import priced_rentals, returned_overdue_micros
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables

# The pseudocount that smooths each group's late rate towards the overall rate, and the L2 penalty
# that shrinks a customer's effect towards zero (the inverse of its prior variance).
PRIOR_LOANS = 20
CUSTOMER_PENALTY = 0.7

_GROUP_KEYS = ["rental_duration", "weekday"]


def predict_late_returns(tables: Tables, cutoff: datetime) -> DataFrame:
    """Predict `late_probability` for rentals from `cutoff` on, training on those returned earlier.

    `is_late` is the ground truth label for evaluation, and is null for open rentals.
    """
    rentals = materialize(
        priced_rentals(tables).select(
            "rental_id",
            "customer_id",
            "rental_duration",
            weekday(utc_date("rental_date")).alias("weekday"),
            when(isnotnull("return_date"), returned_overdue_micros() > 0).alias(
                "is_late"
            ),
            (col("rental_date") >= cutoff).alias("is_new"),
            (col("return_date") < cutoff).alias("has_ended"),
        )
    )
    train_df = rentals.filter(~col("is_new") & col("has_ended"))
    group_counts = materialize(
        train_df.groupBy(_GROUP_KEYS).agg(
            count_if("is_late").alias("late"), count("*").alias("loans")
        )
    )
    late_count, total_count = (
        group_counts.select(F.sum("late"), F.sum("loans")).fillna(0).first()
    )
    overall_rate = (late_count + 1) / (total_count + 2)
    base_rate = (zeroifnull("late") + PRIOR_LOANS * overall_rate) / (
        zeroifnull("loans") + PRIOR_LOANS
    )

    residual_sum = F.sum(col("is_late").cast("int") - base_rate)
    effect = residual_sum / (F.sum(base_rate * (1 - base_rate)) + CUSTOMER_PENALTY)
    customer_effects = (
        train_df.join(group_counts, _GROUP_KEYS)
        .groupBy("customer_id")
        .agg(effect.alias("effect"))
    )

    new_rentals = rentals.filter("is_new").join(group_counts, _GROUP_KEYS, "left")
    probability = _shift_odds(base_rate, zeroifnull("effect"))
    scored = join_skewed(new_rentals, customer_effects, ["customer_id"], "left")
    return scored.select("rental_id", "is_late", probability.alias("late_probability"))


def _shift_odds(probability: Column, log_odds_ratio: Column) -> Column:
    return 1 / (1 + (1 - probability) / probability * exp(-log_odds_ratio))

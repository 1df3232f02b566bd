"""Daily rental forecast per store: chain-wide weekly trend * weekday share * store share.

Daily counts for a single store are too noisy to show a trend or weekly seasonality, so both are
estimated across the whole chain. All history is used, with older data weighted less. The trend is
fitted on weekly totals so that day-of-week seasonality does not bias it.
"""

from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    get,
    greatest,
    lit,
    pmod,
    try_divide,
)

from reelmart.functions.dates import explode_date_range, utc_midnight, utc_date
from reelmart.functions.numbers import floor_div
from reelmart.plans.stock.loans import join_rentals_to_inventory
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables

# Exponential decay: an observation's weight halves after this many weeks.
HALF_LIFE_WEEKS = 13


class ChainModel(NamedTuple):
    """Chain-wide rentals in week 0, their change per week, and each day's share of a week."""

    level: float = 0.0
    slope: float = 0.0
    day_shares: tuple[float, ...] = (0.0,) * 7


def forecast_store_demand(tables: Tables, first_day: date, days: int) -> DataFrame:
    """Return daily `forecast` and `actual` rentals per store, training on earlier days only."""
    last_day = first_day + timedelta(days=days - 1)
    daily_rentals = materialize(
        join_rentals_to_inventory(tables)
        .filter(col("rental_date") < utc_midnight(last_day + timedelta(days=1)))
        .groupBy("store_id", utc_date("rental_date").alias("fdate"))
        .agg(count("*").alias("actual"))
    )
    day_offset = datediff("fdate", lit(first_day))
    week_offset = floor_div(day_offset, 7)
    train_df = daily_rentals.filter(day_offset < 0)
    weight = F.sum(col("actual") * F.pow(lit(2), week_offset / HALF_LIFE_WEEKS)).alias(
        "weight"
    )

    # Safe to collect: there is one row per calendar day, regardless of rental volume.
    history = train_df.groupBy(day_offset).agg(F.sum("actual"), weight).collect()
    model = _fit_chain_model(*np.array(history).T[:2]) if history else ChainModel()
    weekly_trend = greatest(model.level + model.slope * week_offset, lit(0))
    store_share = try_divide("weight", lit(sum(row.weight for row in history)))
    forecast = (
        weekly_trend
        * get(lit(list(model.day_shares)), pmod(day_offset, lit(7)))
        * store_share
    )
    return (
        tables["store"]
        .join(train_df.groupBy("store_id").agg(weight), "store_id", "left")
        .withColumn("fdate", explode_date_range(lit(first_day), lit(last_day)))
        .join(daily_rentals, ["store_id", "fdate"], "left")
        .select("store_id", "fdate", "actual", forecast.alias("forecast"))
        .fillna({"actual": 0, "forecast": 0.0})
    )


def _fit_chain_model(days: np.ndarray, rental_counts: np.ndarray) -> ChainModel:
    """Fit a weighted least-squares line to weekly totals, from the first rental through week -1.

    A partial first week is weighted by its coverage. The slope is shrunk according to its
    uncertainty, so a short or noisy history yields little trend.
    """
    days = days.astype(int)
    day_shares = np.bincount(days % 7, rental_counts, 7) / rental_counts.sum()
    weeks = np.arange(days.min() // 7, 0)
    coverage = np.where(weeks == weeks[0], day_shares[days.min() % 7 :].sum(), 1)
    weekly_totals = (
        np.bincount(days // 7 - weeks[0], rental_counts, len(weeks)) / coverage
    )
    weights = coverage * 2 ** (weeks / HALF_LIFE_WEEKS)

    mean_x, mean_y = np.average([weeks, weekly_totals], axis=1, weights=weights)
    (var_x, cov_xy), (_, var_y) = np.cov(weeks, weekly_totals, aweights=weights, ddof=0)
    explained = cov_xy**2 * max(len(weeks) - 2, 0)
    unexplained = max(var_x * var_y - cov_xy**2, 0)
    slope = cov_xy / var_x * explained / (explained + unexplained) if explained else 0
    return ChainModel(
        float(mean_y - slope * mean_x), float(slope), tuple(day_shares.tolist())
    )

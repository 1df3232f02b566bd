"""Model training and scoring jobs. Each excludes future or held-out rows from training."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart import period
from reelmart.plans.models import (
    categories,
    demand,
    late_returns,
    recommendations,
    segments,
)
from reelmart.sources.inputs import read_tables


def predict_late_returns(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2022, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on past rentals and predict each new rental's probability of a late return."""
    return late_returns.predict_late_returns(read_tables(spark, data_dir), cutoff)


def recommend_films(
    spark: SparkSession,
    data_dir: str,
    before: datetime = period.HALF_YEAR_CLOSE,
    count: int = 10,
) -> DataFrame:
    """Recommend unseen films to each customer based on the rental history."""
    return recommendations.recommend_films(read_tables(spark, data_dir), before, count)


def segment_customers(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 1
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_tables(spark, data_dir), count, seed)


def forecast_store_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 7, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast each store's daily rentals, by default for the period's last four weeks."""
    return demand.forecast_store_demand(read_tables(spark, data_dir), first_day, days)


def suggest_film_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every film, mainly for uncategorized films that reports exclude."""
    return categories.suggest_categories(read_tables(spark, data_dir))

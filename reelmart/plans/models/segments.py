"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from reelmart.functions.dates import utc_date
from reelmart.functions.numbers import to_money
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables

# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100


def segment_customers(tables: Tables, num_segments: int, seed: int) -> DataFrame:
    """Return the RFM features and zero-based `segment` of each customer with rentals."""
    rfm = materialize(_build_customer_features(tables))
    # Log-transform the skewed features so that outliers do not dominate the centroids.
    features = [
        col("recency_days"),
        log1p("rentals"),
        log1p(greatest("spent", lit(0))),
    ]
    statistics = [array(*map(agg_func, features)) for agg_func in (avg, stddev_pop)]
    means, stddevs = rfm.select(*statistics).first()
    if not any(stddevs):
        return rfm.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = rfm.withColumn("features", array_to_vector(array(*scaled_features)))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _build_customer_features(tables: Tables) -> DataFrame:
    as_of_date = tables["rental"].select(utc_date(F.max("rental_date"))).scalar()
    rentals = tables["rental"].groupBy("customer_id")
    rentals = rentals.agg(
        F.max("rental_date").alias("last_rental"), count("*").alias("rentals")
    )
    spending = (
        tables["payment"].groupBy("customer_id").agg(F.sum("amount").alias("spent"))
    )
    return (
        rentals.join(tables["customer"], "customer_id", "left_semi")
        .join(spending, "customer_id", "left")
        .select(
            "customer_id",
            datediff(as_of_date, utc_date("last_rental")).alias("recency_days"),
            "rentals",
            to_money("spent").alias("spent"),
        )
    )

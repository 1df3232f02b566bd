"""Market basket analysis of films rented in the same checkout.

Two films are co-rented if one customer rents them from one employee within a short interval.
Rentals are aggregated per film into time buckets (`slot`) of that length, and each bucket is joined
only to itself and its adjacent buckets.

A shared account such as the walk-in customer can have many films in every bucket, so its pair count
grows quadratically with the data. Because a pair needs at least two customers, these skewed
accounts are matched against candidate pairs from other accounts. They generate their own candidates
only from films that a busier skewed account also rented alongside another film.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from reelmart.functions.dates import to_micros, time_bucket
from reelmart.operators.joins import join_skewed
from reelmart.operators.rows import explode_records, make_struct
from reelmart.plans.stock.loans import join_rentals_to_inventory
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables

MIN_CUSTOMERS = 2

# An account is treated as skewed if its average rental is in a bucket with more films than this.
CROWDED_CHECKOUT = 16

_BUCKET_KEYS = ["customer_id", "staff_id", "slot"]
_PAIR_KEYS = ["film_a", "film_b"]


def find_co_rented_films(tables: Tables, within: timedelta) -> DataFrame:
    """Return film pairs co-rented by multiple customers, with renter counts and affinity."""
    rental_micros = unix_micros("rental_date")
    slots = materialize(
        join_rentals_to_inventory(tables)
        .withColumn("slot", time_bucket("rental_date", within))
        .groupBy(*_BUCKET_KEYS, "film_id")
        .agg(
            make_struct(first=F.min(rental_micros), last=F.max(rental_micros)).alias(
                "times"
            )
        )
    )
    renter_counts = materialize(
        slots.groupBy("film_id").agg(count_distinct("customer_id").alias("n"))
    )
    slots = slots.join(
        renter_counts.filter(col("n") >= MIN_CUSTOMERS), "film_id", "left_semi"
    )
    skewed_accounts = materialize(_find_skewed_accounts(slots))
    if skewed_accounts.isEmpty():
        customer_pairs = listed_pairs(slots, within)
    else:
        skewed_slots = materialize(
            _drop_isolated_rentals(slots.join(skewed_accounts, "customer_id"))
        )
        non_skewed_pairs = materialize(
            listed_pairs(slots.join(skewed_accounts, "customer_id", "anti"), within)
        )
        candidate_pairs = non_skewed_pairs.union(
            listed_pairs(_filter_shared_with_busier_accounts(skewed_slots), within)
        ).select(_PAIR_KEYS)
        customer_pairs = non_skewed_pairs.union(
            _match_pairs_to_skewed_accounts(
                candidate_pairs.distinct(), skewed_slots.drop("work"), within
            )
        )

    pairs = customer_pairs.groupBy(_PAIR_KEYS).agg(
        count_distinct("customer_id").alias("customers")
    )
    pairs = _join_film_metric(
        pairs.filter(col("customers") >= MIN_CUSTOMERS), renter_counts, "customers"
    )
    affinity = (col("customers") / least("customers_a", "customers_b")).alias(
        "affinity"
    )
    return pairs.select(
        *_PAIR_KEYS, "customers", "customers_a", "customers_b", affinity
    )


def listed_pairs(slots: DataFrame, within: timedelta) -> DataFrame:
    """Generate film pairs per `customer_id` by joining each bucket to itself and the next."""
    right = _suffix_columns(slots, "b").withColumn(
        "step", explode(array(lit(0), lit(1)))
    )
    right = right.withColumn("slot", col("slot") - col("step"))
    film_a, film_b = map(col, _PAIR_KEYS)
    dedup_condition = when(col("step") == 0, film_a < film_b).otherwise(
        film_a != film_b
    )
    return _normalize_pair_order(
        _suffix_columns(slots, "a")
        .join(right, _BUCKET_KEYS)
        .filter(dedup_condition & _close(within))
    )


def _find_skewed_accounts(slots: DataFrame) -> DataFrame:
    """Return skewed accounts with `work`, the estimated cost of generating their pairs."""
    film_count = col("count").cast("double")
    bucket_sizes = slots.groupBy(_BUCKET_KEYS).count().groupBy("customer_id")
    account_costs = bucket_sizes.agg(
        F.sum(film_count * film_count).alias("work"), F.sum(film_count).alias("rentals")
    )
    return account_costs.filter(col("work") > col("rentals") * CROWDED_CHECKOUT).drop(
        "rentals"
    )


def _drop_isolated_rentals(slots: DataFrame) -> DataFrame:
    """Drop rentals that have no other rental in the same or an adjacent bucket."""
    adjacent_counts = (
        slots.groupBy(_BUCKET_KEYS)
        .count()
        .withColumn("slot", _explode_adjacent_buckets())
        .groupBy(_BUCKET_KEYS)
    )
    eligible_buckets = adjacent_counts.agg(F.sum("count").alias("films")).filter(
        col("films") > 1
    )
    return join_skewed(slots, eligible_buckets, _BUCKET_KEYS, "left_semi")


def _filter_shared_with_busier_accounts(skewed_slots: DataFrame) -> DataFrame:
    """Exclude each film's busiest account; a less busy one still generates any shared pair."""
    rank_key = struct("work", "customer_id")
    busiest_per_film = skewed_slots.groupBy("film_id").agg(
        F.max(rank_key).alias("busiest")
    )
    return join_skewed(skewed_slots, busiest_per_film, ["film_id"]).filter(
        rank_key != col("busiest")
    )


def _match_pairs_to_skewed_accounts(
    pairs: DataFrame, skewed_slots: DataFrame, within: timedelta
) -> DataFrame:
    """Find the skewed accounts that co-rented each pair, joining on the rarer film first."""
    film_a, film_b = map(col, _PAIR_KEYS)
    original = make_struct(film_a=film_a, film_b=film_b)
    swapped = make_struct(film_a=film_b, film_b=film_a)
    rarer_first = when(col("slots_a") <= col("slots_b"), original).otherwise(swapped)
    return _normalize_pair_order(
        _join_film_metric(pairs, skewed_slots.groupBy("film_id").count(), "slots")
        .select(explode_records(rarer_first))
        .join(_suffix_columns(skewed_slots, "a"), "film_a")
        .withColumn("slot", _explode_adjacent_buckets())
        .join(_suffix_columns(skewed_slots, "b"), [*_BUCKET_KEYS, "film_b"])
        .filter(_close(within))
    )


def _explode_adjacent_buckets() -> Column:
    return explode(array(*[col("slot") + offset for offset in (-1, 0, 1)]))


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(least(*_PAIR_KEYS), greatest(*_PAIR_KEYS), "customer_id")
    return ordered.toDF(*_PAIR_KEYS, "customer_id")


def _join_film_metric(pairs: DataFrame, film_metric: DataFrame, name: str) -> DataFrame:
    """Join a per-film metric to both sides of each pair as `<name>_a` and `<name>_b`."""
    for side in "ab":
        join_key = f"film_{side}"
        pairs = join_skewed(
            pairs, film_metric.toDF(join_key, f"{name}_{side}"), [join_key]
        )
    return pairs


def _suffix_columns(slots: DataFrame, side: str) -> DataFrame:
    return slots.withColumnsRenamed(
        {"film_id": f"film_{side}", "times": f"times_{side}"}
    )


def _close(within: timedelta) -> Column:
    """Check if two films in the same or adjacent buckets were rented at most `within` apart."""
    gap = greatest("times_a.first", "times_b.first") - least(
        "times_a.last", "times_b.last"
    )
    return gap <= to_micros(within)

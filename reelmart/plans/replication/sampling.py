"""Referentially consistent data samples for development."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64

from reelmart.functions.numbers import to_money
from reelmart.sources.tables import Tables


def sample_by_customer(tables: Tables, share: float, seed: int) -> Tables:
    """Sample a fraction (`share`) of customers with all their addresses, rentals and payments.

    Sampling uses a hash of the seed and customer id, so it is deterministic and stable as new
    customers are added. Rentals and payments are filtered during the scan, before any shuffle.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "customer_id"), 11) / 2**53
    customers = tables["customer"].filter(normalized_hash < share)
    address_ids = customers.select("address_id").distinct()

    def filter_to_sample(df: DataFrame) -> DataFrame:
        sampled_df = df.filter(normalized_hash < share).join(
            customers, "customer_id", "left_semi"
        )
        return sampled_df.select(*df.columns)

    return {
        "customer": customers,
        "address": tables["address"].join(address_ids, "address_id", "left_semi"),
        "rental": filter_to_sample(tables["rental"]),
        "payment": filter_to_sample(tables["payment"]),
    }


def summarize_customer_activity(tables: Tables) -> DataFrame:
    """Aggregate rentals, payments and spend per customer to compare a sample with its source."""
    rentals = tables["rental"].groupBy("customer_id").agg(count("*").alias("rentals"))
    payments = (
        tables["payment"]
        .groupBy("customer_id")
        .agg(count("*").alias("payments"), F.sum("amount").alias("total_paid"))
    )
    return (
        tables["customer"]
        .join(rentals, "customer_id", "left")
        .join(payments, "customer_id", "left")
        .select(
            "customer_id",
            "rentals",
            "payments",
            to_money("total_paid").alias("total_paid"),
        )
        .fillna({"rentals": 0, "payments": 0})
    )

"""The rental and payment fact tables. Neither drops, corrects or adds rows."""

from pyspark.sql import DataFrame

from reelmart.operators.batches import Batch
from reelmart.operators.joins import make_key_filter
from reelmart.sources.tables import Tables

RENTAL_COLUMNS = [
    "rental_id",
    "rental_date",
    "inventory_id",
    "customer_id",
    "return_date",
    "staff_id",
    "film_id",
]
PAYMENT_COLUMNS = [
    "payment_id",
    "customer_id",
    "staff_id",
    "rental_id",
    "inventory_id",
    "film_id",
    "amount",
    "payment_date",
]


def fact_rental(tables: Tables) -> DataFrame:
    """Build the rental fact: each rental with its `film_id` from inventory."""
    inventory = tables["inventory"].select("inventory_id", "film_id")
    return (
        tables["rental"].join(inventory, "inventory_id", "left").select(*RENTAL_COLUMNS)
    )


def fact_payment(tables: Tables) -> DataFrame:
    """Build the payment fact: each payment row with its rental's `inventory_id` and `film_id`.

    The two lookups are joined to each other first, so the wide payment rows are shuffled once.
    """
    return derive_payment_fact(tables["payment"], fact_rental(tables))


def derive_payment_fact(payments: DataFrame, rental_facts: DataFrame) -> DataFrame:
    """Derive the payment fact from an existing rental fact."""
    rental_lookup = rental_facts.select("rental_id", "inventory_id", "film_id")
    return payments.join(rental_lookup, "rental_id", "left").select(*PAYMENT_COLUMNS)


def with_inventory_columns(
    payments: DataFrame, batch: Batch, tables: Tables
) -> DataFrame:
    """Add `inventory_id`, `film_id` and `store_id` to payments from a batch, null if unmatched.

    Rentals and inventory are pre-filtered to the batch's keys, so a small batch shuffles neither.
    """
    rentals = tables["rental"].select("rental_id", "inventory_id")
    rentals = rentals.filter(batch.in_range("rental_id"))
    inventory = tables["inventory"].drop("last_update")
    if batch.is_small:
        rentals = rentals.transform(batch.only("rental_id"))
        inventory = inventory.transform(
            make_key_filter(rentals.select("inventory_id"), batch.size)
        )
    with_inventory_id = payments.join(batch.small(rentals), "rental_id", "left")
    return with_inventory_id.join(batch.small(inventory), "inventory_id", "left")

"""The inventory, staff, customer and film dimensions.

All lookups are left joins: rows with an unmatched foreign key are kept, with null attributes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, sort_array

from reelmart.functions.numbers import whole_number
from reelmart.functions.text import empty_as_null, full_name, title_case
from reelmart.operators.joins import broadcast_if_small, lookup_attributes
from reelmart.operators.rows import with_placeholder
from reelmart.plans.warehouse.geography import enrich_addresses
from reelmart.sources.tables import Tables

# Placeholder values that downstream consumers of the warehouse depend on.
NO_DISTRICT = "No district"
UNKNOWN_ACTOR_ID = -1
UNKNOWN_ACTOR_NAME = "UNKNOWN NAME"
NO_CAST = "-1"

LOCATION_COLUMNS = ["address", "district", "city", "country"]

# Estimated broadcast size of a row with location columns. An address may contain long notes.
BYTES_PER_LOCATED_ROW = 4096


def dim_inventory(tables: Tables) -> DataFrame:
    """Build the inventory dimension: each copy with its store's manager and location."""
    stores = _with_location(tables, tables["store"])
    stores = stores.select("store_id", "manager_staff_id", *LOCATION_COLUMNS)
    inventory = tables["inventory"].select("inventory_id", "film_id", "store_id")
    stores = broadcast_if_small(stores, tables["store"].count(), BYTES_PER_LOCATED_ROW)
    return lookup_attributes(inventory, "store_id", stores)


def dim_staff(tables: Tables) -> DataFrame:
    """Build the staff dimension with locations, excluding username, password and picture."""
    staff = _with_location(tables, tables["staff"])
    return staff.select(
        "staff_id", "first_name", "last_name", "email", *LOCATION_COLUMNS, "store_id"
    )


def dim_customer(tables: Tables) -> DataFrame:
    """Build the customer dimension, filling missing districts and making zip and phone numeric."""
    addresses = enrich_addresses(tables).withColumns(
        {
            "district": district_or_placeholder(),
            "zip": whole_number("postal_code"),
            "phone": whole_number("phone"),
        }
    )
    customers = tables["customer"].select(
        "customer_id",
        "store_id",
        "first_name",
        "last_name",
        "email",
        "active",
        "address_id",
    )
    return lookup_attributes(
        customers,
        "address_id",
        addresses.select("address_id", *LOCATION_COLUMNS, "zip", "phone"),
    )


def dim_films(tables: Tables) -> DataFrame:
    """Build the film dimension: one row per film and category link, with language and actors."""
    categories = tables["category"].select("category_id", col("name").alias("category"))
    languages = tables["language"].select("language_id", col("name").alias("language"))
    film_categories = lookup_attributes(
        tables["film_category"].drop("last_update"), "category_id", categories
    )
    return (
        lookup_attributes(tables["film"], "language_id", languages)
        .join(collect_cast_names(tables), "film_id", "left")
        .join(film_categories, "film_id", "left")
        .select(
            "film_id",
            "title",
            "description",
            "category",
            "language",
            "rating",
            "release_year",
            "rental_duration",
            coalesce("actor", array(lit(NO_CAST))).alias("actor"),
            "special_features",
            "fulltext",
            "length",
            "rental_rate",
            "replacement_cost",
        )
    )


def district_or_placeholder() -> Column:
    """Return the district, or a placeholder if null or empty. Whitespace-only values are kept."""
    return coalesce(empty_as_null("district"), lit(NO_DISTRICT))


def get_actor_names(
    tables: Tables, unknown_name: str = UNKNOWN_ACTOR_NAME
) -> DataFrame:
    """Return each `actor_id` with its title-cased name as `actor`, plus the unknown actor row."""
    actors = tables["actor"].select("actor_id", title_case(full_name()).alias("actor"))
    return with_placeholder(actors, actor_id=UNKNOWN_ACTOR_ID, actor=unknown_name)


def collect_cast_names(tables: Tables) -> DataFrame:
    """Collect each film's sorted, distinct actor names ahead of the join to the wide film table."""
    film_actors = tables["film_actor"].join(get_actor_names(tables), "actor_id")
    return film_actors.groupBy("film_id").agg(
        sort_array(collect_set("actor")).alias("actor")
    )


def _with_location(tables: Tables, df: DataFrame) -> DataFrame:
    enriched = lookup_attributes(df, "address_id", enrich_addresses(tables, used_by=df))
    return enriched.withColumn("district", empty_as_null("district"))

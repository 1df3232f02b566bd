"""Addresses denormalized with city and country."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelmart.operators.joins import lookup_attributes
from reelmart.operators.rows import slice_rows
from reelmart.sources.tables import Tables

# In older address extracts the stores come first, then the staff, then the customers.
STORE_ROWS = 2
STAFF_ROWS = 2


def with_city_and_country(df: DataFrame, tables: Tables) -> DataFrame:
    """Replace `city_id` with the city and country names, null if unmatched.

    Both lookup tables are joined directly to `df`. Spark knows their sizes and broadcasts them,
    which it would not do if they were joined to each other first.
    """
    cities, countries = (
        tables[name].drop("last_update") for name in ("city", "country")
    )
    return lookup_attributes(
        lookup_attributes(df, "city_id", cities), "country_id", countries
    )


def enrich_addresses(tables: Tables, used_by: DataFrame | None = None) -> DataFrame:
    """Return addresses with `city` and `country`, null if unmatched.

    `used_by` limits the result to addresses referenced by a small table, such as the stores. This
    avoids the shuffle of the full address table that an outer join from that table would require.
    """
    addresses = tables["address"].drop("last_update")
    if used_by is not None:
        addresses = addresses.join(
            used_by.select("address_id"), "address_id", "left_semi"
        )
    return with_city_and_country(addresses, tables)


def assign_address_roles(tables: Tables, store_rows: int, staff_rows: int) -> DataFrame:
    """Label each address as store, staff or customer by its position in `address_id` order."""
    address_ids = tables["address"].select("address_id")
    stores = slice_rows(address_ids, "address_id", store_rows).withColumn(
        "role", lit("store")
    )
    staff = slice_rows(address_ids, "address_id", staff_rows, store_rows).withColumn(
        "role", lit("staff")
    )
    return (
        enrich_addresses(tables)
        .join(stores.union(staff), "address_id", "left")
        .fillna({"role": "customer"})
        .select("address_id", "role", "address", "city", "country")
    )

"""Customer and staff directories, mailing lists and duplicate account linkage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from reelmart.functions.text import full_name, concat_non_null
from reelmart.operators.components import connected_components
from reelmart.operators.joins import join_skewed, lookup_attributes
from reelmart.operators.rows import explode_records, make_struct
from reelmart.plans.warehouse.geography import enrich_addresses
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables


def active_status_label() -> Column:
    """Return "active" or an empty string based on `activebool`; the `active` column may differ."""
    return when(col("activebool"), "active").otherwise("")


def customer_list(tables: Tables) -> DataFrame:
    """Return customers with a known address, city and country."""
    return _build_directory(
        tables["customer"], tables, active_status_label().alias("notes")
    )


def staff_list(tables: Tables) -> DataFrame:
    """Return employees with a known address, city and country."""
    return _build_directory(tables["staff"], tables)


def build_mailing_list(tables: Tables) -> DataFrame:
    """Return each active customer with a single-line address, omitting missing fields."""
    address_line = concat_non_null(
        "address", "address2", "district", "postal_code", "city", "country"
    )
    addresses = enrich_addresses(tables).select(
        "address_id", address_line.alias("postal_address")
    )
    active_customers = tables["customer"].filter("activebool")
    active_customers = active_customers.select(
        "customer_id", full_name().alias("name"), "address_id"
    )
    return lookup_attributes(active_customers, "address_id", addresses)


def find_linked_accounts(tables: Tables) -> DataFrame:
    """Group customer accounts into connected components by shared email or phone number.

    Each account is linked only to the lowest customer ID with the same contact, so the edge count
    stays linear in the number of accounts even for a widely shared contact.
    """
    phones = tables["address"].select("address_id", "phone")
    normalized_contacts = explode_records(
        make_struct(kind="email", contact=lower(trim("email"))),
        make_struct(kind="phone", contact=regexp_replace("phone", "[^0-9]+", "")),
    )
    contacts = lookup_attributes(tables["customer"], "address_id", phones).select(
        "customer_id", normalized_contacts
    )
    contacts = contacts.filter(col("contact") != "")
    min_customer_ids = contacts.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("first_id")
    )
    edges = join_skewed(contacts, min_customer_ids, ["kind", "contact"]).select(
        "customer_id", "first_id"
    )

    components = materialize(connected_components(edges.toDF("a", "b")))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    components = join_skewed(components, groups, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        tables["customer"]
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _build_directory(
    people: DataFrame, tables: Tables, *extra_columns: Column
) -> DataFrame:
    addresses = enrich_addresses(tables).filter(isnotnull("country"))
    return people.join(addresses, "address_id").select(
        col(people.columns[0]).alias("id"),
        full_name().alias("name"),
        "address",
        col("postal_code").alias("zip code"),
        "phone",
        "city",
        "country",
        *extra_columns,
        col("store_id").alias("sid"),
    )

"""Customer and address listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from reelmart.functions.numbers import whole_number
from reelmart.functions.text import full_name, concat_non_null, title_case
from reelmart.operators.rows import skip_rows, slice_rows
from reelmart.plans.customers import directory
from reelmart.plans.stock.availability import open_rentals
from reelmart.plans.warehouse.dimensions import (
    LOCATION_COLUMNS,
    district_or_placeholder,
)
from reelmart.plans.warehouse.geography import STAFF_ROWS, STORE_ROWS, enrich_addresses
from reelmart.sources.inputs import read_tables


def anonymous_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers without name, email or address, for consumers without PII access."""
    customers = read_tables(spark, data_dir)["customer"]
    return customers.drop("first_name", "last_name", "email", "address_id")


def customer_salutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's full name in title case, for use in letters."""
    customers = read_tables(spark, data_dir)["customer"]
    return customers.select("customer_id", title_case(full_name()).alias("name"))


def email_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer as `name <email>`, or null if the email is missing."""
    recipient = concat(full_name(), lit(" <"), "email", lit(">")).alias("recipient")
    return read_tables(spark, data_dir)["customer"].select("customer_id", recipient)


def account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's status label and whether the legacy `active` flag matches it."""
    flags_match = col("activebool") == (col("active") != 0)
    return read_tables(spark, data_dir)["customer"].select(
        "customer_id",
        directory.active_status_label().alias("notes"),
        when(flags_match, "confirmed").otherwise("to check").alias("flags"),
    )


def customers_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer names and addresses sorted by country, then city, for mailings."""
    customers = directory.customer_list(read_tables(spark, data_dir))
    return customers.orderBy("country", "city", "id").select("id", "name", "address")


def customers_with_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least one open rental."""
    tables = read_tables(spark, data_dir)
    renter_ids = open_rentals(tables["rental"]).select("customer_id").distinct()
    return tables["customer"].join(renter_ids, "customer_id", "left_semi")


def customers_without_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have never rented."""
    tables = read_tables(spark, data_dir)
    renter_ids = tables["rental"].select("customer_id").distinct()
    return tables["customer"].join(renter_ids, "customer_id", "left_anti")


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with its city and country names."""
    return enrich_addresses(read_tables(spark, data_dir)).select(
        "address_id", *LOCATION_COLUMNS
    )


def address_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each address's postal code and phone as integers; invalid values become null."""
    return read_tables(spark, data_dir)["address"].select(
        "address_id",
        whole_number("postal_code").alias("zip"),
        whole_number("phone").alias("phone"),
    )


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with null fields filled in, for printing labels."""
    addresses = read_tables(spark, data_dir)["address"].withColumn(
        "district", district_or_placeholder()
    )
    labels = addresses.select(
        "address_id", "address", "address2", "district", "postal_code"
    )
    return labels.fillna("")


def address_supplements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate `address2` and `postal_code` for each address; null if both are missing."""
    supplement = concat_non_null("address2", "postal_code").alias("supplement")
    return read_tables(spark, data_dir)["address"].select("address_id", supplement)


def store_address_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first addresses by ID, which legacy extracts reserve for stores."""
    return slice_rows(read_tables(spark, data_dir)["address"], "address_id", STORE_ROWS)


def staff_address_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses right after the store rows, which legacy extracts reserve for staff."""
    addresses = read_tables(spark, data_dir)["address"]
    return slice_rows(addresses, "address_id", STAFF_ROWS, skip=STORE_ROWS)


def customer_address_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all addresses after the rows that legacy extracts reserve for stores and staff."""
    addresses = read_tables(spark, data_dir)["address"]
    return skip_rows(addresses, "address_id", STORE_ROWS + STAFF_ROWS)

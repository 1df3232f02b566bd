"""Schemas, keys, constraints and defaults for the fifteen source tables of the rental business."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
INSTANT = TimestampType()

# Constraints that the operational database enforces on film and language values.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
FIRST_RELEASE_YEAR, LAST_RELEASE_YEAR = 1901, 2155
LANGUAGE_NAME_WIDTH = 20


class ClockDefault(Enum):
    """Column defaults that resolve to the timestamp or date of the insert."""

    NOW = "now"
    TODAY = "today"


@dataclass(frozen=True)
class Table:
    """A source table definition, with its fields in extract order.

    Non-nullable fields are required everywhere. Columns in `required_to_load` may be null in an
    extract: the warehouse tolerates those nulls, but a stored source table rejects them.
    """

    name: str
    fields: tuple[StructField, ...]
    primary_key: tuple[str, ...]
    also_unique: tuple[tuple[str, ...], ...] = ()
    required_to_load: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null in a stored row."""
        return [
            column.name
            for column in self.fields
            if not column.nullable or column.name in self.required_to_load
        ]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [self.primary_key, *self.also_unique]

    def default(self, column: str) -> object:
        """Return the default value used when an insert omits `column`."""
        return (
            ClockDefault.NOW if column == "last_update" else self.defaults.get(column)
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `child.column` to `parent`. `cascades` means ON UPDATE CASCADE."""

    child: str
    column: str
    parent: str
    cascades: bool = True


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


LAST_UPDATE = required("last_update", INSTANT)

COUNTRY = Table(
    "country",
    (required("country_id", ID), required("country", TEXT), LAST_UPDATE),
    primary_key=("country_id",),
)
CITY = Table(
    "city",
    (
        required("city_id", ID),
        required("city", TEXT),
        optional("country_id", ID),
        LAST_UPDATE,
    ),
    primary_key=("city_id",),
    required_to_load=("country_id",),
)
LANGUAGE = Table(
    "language",
    (required("language_id", ID), required("name", TEXT), LAST_UPDATE),
    primary_key=("language_id",),
)
CATEGORY = Table(
    "category",
    (required("category_id", ID), required("name", TEXT), LAST_UPDATE),
    primary_key=("category_id",),
)
STORE = Table(
    "store",
    (
        required("store_id", ID),
        optional("manager_staff_id", ID),
        optional("address_id", ID),
        LAST_UPDATE,
    ),
    primary_key=("store_id",),
    also_unique=(("manager_staff_id",),),
    required_to_load=("manager_staff_id", "address_id"),
)
STAFF = Table(
    "staff",
    (
        required("staff_id", ID),
        required("first_name", TEXT),
        required("last_name", TEXT),
        required("address_id", ID),
        optional("email", TEXT),
        required("store_id", ID),
        required("active", BooleanType()),
        required("username", TEXT),
        optional("password", TEXT),
        LAST_UPDATE,
        optional("picture", BinaryType()),
    ),
    primary_key=("staff_id",),
    defaults={"active": True},
)
ADDRESS = Table(
    "address",
    (
        required("address_id", ID),
        required("address", TEXT),
        optional("address2", TEXT),
        required("district", TEXT),
        required("city_id", ID),
        optional("postal_code", TEXT),
        required("phone", TEXT),
        LAST_UPDATE,
    ),
    primary_key=("address_id",),
)
CUSTOMER = Table(
    "customer",
    (
        required("customer_id", ID),
        required("store_id", ID),
        required("first_name", TEXT),
        required("last_name", TEXT),
        optional("email", TEXT),
        required("address_id", ID),
        required("activebool", BooleanType()),
        required("create_date", DateType()),
        optional("last_update", INSTANT),
        optional("active", IntegerType()),
    ),
    primary_key=("customer_id",),
    defaults={"activebool": True, "create_date": ClockDefault.TODAY},
)
ACTOR = Table(
    "actor",
    (
        required("actor_id", ID),
        required("first_name", TEXT),
        required("last_name", TEXT),
        LAST_UPDATE,
    ),
    primary_key=("actor_id",),
)
FILM = Table(
    "film",
    (
        required("film_id", ID),
        required("title", TEXT),
        optional("description", TEXT),
        optional("release_year", IntegerType()),
        required("language_id", ID),
        optional("original_language_id", ID),
        required("rental_duration", ShortType()),
        required("rental_rate", DecimalType(4, 2)),
        optional("length", ShortType()),
        required("replacement_cost", DecimalType(5, 2)),
        optional("rating", TEXT),
        LAST_UPDATE,
        optional("special_features", ArrayType(TEXT)),
        required("fulltext", TEXT),
    ),
    primary_key=("film_id",),
    defaults={
        "rental_duration": 3,
        "rental_rate": Decimal("4.99"),
        "replacement_cost": Decimal("19.99"),
        "rating": "G",
    },
)
FILM_ACTOR = Table(
    "film_actor",
    (required("actor_id", ID), required("film_id", ID), LAST_UPDATE),
    primary_key=("actor_id", "film_id"),
)
FILM_CATEGORY = Table(
    "film_category",
    (required("film_id", ID), required("category_id", ID), LAST_UPDATE),
    primary_key=("film_id", "category_id"),
)
INVENTORY = Table(
    "inventory",
    (
        required("inventory_id", ID),
        required("film_id", ID),
        required("store_id", ID),
        LAST_UPDATE,
    ),
    primary_key=("inventory_id",),
)
RENTAL = Table(
    "rental",
    (
        required("rental_id", ID),
        required("rental_date", INSTANT),
        required("inventory_id", ID),
        required("customer_id", ID),
        optional("return_date", INSTANT),
        required("staff_id", ID),
        LAST_UPDATE,
    ),
    primary_key=("rental_id",),
    also_unique=(("rental_date", "inventory_id", "customer_id"),),
)
PAYMENT = Table(
    "payment",
    (
        required("payment_id", ID),
        required("customer_id", ID),
        required("staff_id", ID),
        required("rental_id", ID),
        required("amount", DecimalType(5, 2)),
        required("payment_date", INSTANT),
    ),
    primary_key=("payment_date", "payment_id"),
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        COUNTRY,
        CITY,
        LANGUAGE,
        CATEGORY,
        STORE,
        STAFF,
        ADDRESS,
        CUSTOMER,
        ACTOR,
        FILM,
        FILM_ACTOR,
        FILM_CATEGORY,
        INVENTORY,
        RENTAL,
        PAYMENT,
    )
}

FOREIGN_KEYS = (
    ForeignKey("city", "country_id", "country"),
    ForeignKey("address", "city_id", "city"),
    ForeignKey("store", "address_id", "address"),
    ForeignKey("staff", "address_id", "address"),
    ForeignKey("staff", "store_id", "store", cascades=False),
    ForeignKey("customer", "address_id", "address"),
    ForeignKey("customer", "store_id", "store"),
    ForeignKey("film", "language_id", "language"),
    ForeignKey("film", "original_language_id", "language"),
    ForeignKey("film_actor", "actor_id", "actor"),
    ForeignKey("film_actor", "film_id", "film"),
    ForeignKey("film_category", "film_id", "film"),
    ForeignKey("film_category", "category_id", "category"),
    ForeignKey("inventory", "film_id", "film"),
    ForeignKey("inventory", "store_id", "store"),
    ForeignKey("rental", "inventory_id", "inventory"),
    ForeignKey("rental", "customer_id", "customer"),
    ForeignKey("rental", "staff_id", "staff"),
    ForeignKey("payment", "customer_id", "customer", cascades=False),
    ForeignKey("payment", "staff_id", "staff", cascades=False),
    ForeignKey("payment", "rental_id", "rental", cascades=False),
)

"""Expose the operational Parquet files in the data directory as the fifteen source tables.

The five small tables are stored together in `lookup`, the two link tables in `film_link`, and the
customer table as `customer_account`. The directory also contains two feeds: pending changes in
`change_request` and the raw lines of later extracts in `extract_line`.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from reelmart import schema
from reelmart.schema import ID, INSTANT, LAST_UPDATE, TEXT, optional, required

# The input to every plan: DataFrames keyed by table name, regardless of their source.
Tables = Mapping[str, DataFrame]

EDITABLE_COLUMNS = [
    name
    for name in schema.CUSTOMER.columns
    if name not in ("customer_id", "last_update")
]

LOOKUP = StructType(
    [
        required("lookup_id", ID),
        required("kind", TEXT),
        required("name", TEXT),
        optional("country_id", ID),
        optional("manager_staff_id", ID),
        optional("address_id", ID),
        LAST_UPDATE,
    ]
)
FILM_LINK = StructType(
    [
        required("film_id", ID),
        required("kind", TEXT),
        required("linked_id", ID),
        LAST_UPDATE,
    ]
)
CHANGE_REQUEST = StructType(
    [
        required("change_id", ID),
        required("kind", TEXT),
        required("changed_at", INSTANT),
        optional("customer_id", ID),
        required("set_columns", ArrayType(TEXT)),
        *[
            optional(name, schema.CUSTOMER.schema[name].dataType)
            for name in EDITABLE_COLUMNS
        ],
        optional("film_id", ID),
        optional("new_film_id", ID),
    ]
)
EXTRACT_LINE = StructType(
    [required("line_id", ID), required("file_name", TEXT), required("line", TEXT)]
)

FEEDS = ("change_request", "extract_line")
FILE_SCHEMAS = {
    "lookup": LOOKUP,
    "staff": schema.STAFF.schema,
    "address": schema.ADDRESS.schema,
    "customer_account": schema.CUSTOMER.schema,
    "actor": schema.ACTOR.schema,
    "film": schema.FILM.schema,
    "film_link": FILM_LINK,
    "inventory": schema.INVENTORY.schema,
    "rental": schema.RENTAL.schema,
    "payment": schema.PAYMENT.schema,
    "change_request": CHANGE_REQUEST,
    "extract_line": EXTRACT_LINE,
}

# Maps each table stored in a shared file to (file stem, `kind` value, columns to select).
_SHARED_FILE_LAYOUTS = {
    "country": ("lookup", "country", ["lookup_id", "name"]),
    "city": ("lookup", "city", ["lookup_id", "name", "country_id"]),
    "language": ("lookup", "language", ["lookup_id", "name"]),
    "category": ("lookup", "category", ["lookup_id", "name"]),
    "store": ("lookup", "store", ["lookup_id", "manager_staff_id", "address_id"]),
    "film_actor": ("film_link", "actor", ["linked_id", "film_id"]),
    "film_category": ("film_link", "category", ["film_id", "linked_id"]),
}


class LazyTables(Mapping[str, DataFrame]):
    """Loads each table on first access, so a job depends only on the tables it reads."""

    def __init__(self, names: Iterable[str], load_table: Callable[[str], DataFrame]):
        self._names = list(names)
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self._open(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_parquet_tables(
    spark: SparkSession, data_dir: str, check_columns: bool = False
) -> Tables:
    """Read the source tables and feeds in `data_dir` with their declared schemas.

    Spark reads a declared column as null if it is missing from a file. `check_columns` raises an
    error instead, at the cost of one Parquet footer read per table.
    """

    @cache
    def read_file(name: str) -> DataFrame:
        path = f"{data_dir}/{name}.parquet"
        if check_columns:
            require_columns(spark.read.parquet(path), FILE_SCHEMAS[name].names, name)
        return spark.read.schema(FILE_SCHEMAS[name]).parquet(path)

    def load_table(name: str) -> DataFrame:
        if name not in _SHARED_FILE_LAYOUTS:
            return read_file(get_file_stem(name))
        file_stem, kind, columns = _SHARED_FILE_LAYOUTS[name]
        df = (
            read_file(file_stem)
            .filter(col("kind") == kind)
            .select(*columns, "last_update")
        )
        return df.toDF(*schema.SOURCE_TABLES[name].columns)

    return LazyTables([*schema.SOURCE_TABLES, *FEEDS], load_table)


def get_file_stem(table_name: str) -> str:
    """Return the name of the file that stores a table, without its extension."""
    if table_name in _SHARED_FILE_LAYOUTS:
        return _SHARED_FILE_LAYOUTS[table_name][0]
    return "customer_account" if table_name == "customer" else table_name


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the declared columns {', '.join(missing)}"
        )

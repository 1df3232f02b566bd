"""Schema contracts for the published warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelmart.sources.published import read_csv
from reelmart.sources.versioned import VersionedFolder

STAR_COLUMNS = {
    "dim_dates": """
        date_id int, fdate date, year int, month int, day int, dow int, dow_name string,
        month_name string, quarter int, `y-m` string, `y-q` string
    """,
    "dim_inventory": """
        inventory_id bigint, film_id bigint, manager_staff_id bigint,
        address string, district string, city string, country string
    """,
    "dim_staff": """
        staff_id bigint, first_name string, last_name string, email string,
        address string, district string, city string, country string, store_id bigint
    """,
    "dim_customer": """
        customer_id bigint, store_id bigint, first_name string, last_name string, email string,
        active int, address string, district string, city string, country string,
        zip bigint, phone bigint
    """,
    "dim_films": """
        film_id bigint, title string, description string, category string, language string,
        rating string, release_year int, rental_duration smallint, actor array<string>,
        special_features array<string>, fulltext string, length smallint,
        rental_rate decimal(4,2), replacement_cost decimal(5,2)
    """,
    "fact_rental": """
        rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint,
        return_date timestamp, staff_id bigint, film_id bigint
    """,
    "fact_payment": """
        payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint,
        inventory_id bigint, film_id bigint, amount decimal(5,2), payment_date timestamp
    """,
}


def get_star_table_schema(table_name: str) -> StructType:
    return StructType.fromDDL(STAR_COLUMNS[table_name])


def read_published(warehouse: VersionedFolder, table_name: str) -> DataFrame:
    """Read a table's CSV files with its declared schema, validating the header first."""
    return read_csv(
        warehouse.spark, warehouse.root, table_name, get_star_table_schema(table_name)
    )

"""Jobs that build, publish and update the star schema."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.warehouse import build, geography, history, layout, merge, refresh
from reelmart.sources import releases
from reelmart.sources.extracts import ExtractFolder
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import VersionedFolder, open_output_folder


def build_warehouse(
    spark: SparkSession, extract_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the seven tables from extracts, publish them as CSV and return their totals."""
    warehouse = open_output_folder(spark, out_dir, "warehouse")
    build.build_star(
        build.stage_extracts(spark, ExtractFolder(spark, extract_dir).tables()),
        warehouse,
    )
    return build.summarize_published_tables(warehouse)


def resume_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    build_id: str = "first",
) -> DataFrame:
    """Write the seven tables as Parquet, resuming where a previous run of the build stopped."""
    warehouse = open_output_folder(spark, out_dir, "warehouse")
    sources = read_tables(spark, data_dir)
    star_tables = build.define_star_tables(spark, sources, stored=warehouse)
    build.resume_build(
        star_tables,
        warehouse,
        build_id,
        source=build.compute_input_fingerprint(spark, sources),
    )
    return build.get_build_status(warehouse)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into the published star schema and count the changes since its build."""
    warehouse = open_output_folder(spark, out_dir, "warehouse")
    tables = read_tables(spark, data_dir)
    if not all(name in warehouse for name in layout.STAR_COLUMNS):
        build.build_star(tables, warehouse)
    refresh.apply_delivery(warehouse, tables, tables["extract_line"])
    build.publish_changed(warehouse)
    return refresh.summarize_changes_since_build(warehouse)


def publish_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Publish tables changed by a merge or resumable build as CSV and return table totals."""
    warehouse = VersionedFolder(spark, warehouse_dir)
    build.publish_changed(warehouse)
    return build.summarize_published_tables(warehouse)


def dim_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension: every day from 2022 to 2025, plus an unknown-date row."""
    return _publish_table(
        open_output_folder(spark, out_dir, "warehouse"), data_dir, "dim_dates"
    )


def dim_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the inventory dimension: every item with its store's manager and location."""
    return _publish_table(
        open_output_folder(spark, out_dir, "warehouse"), data_dir, "dim_inventory"
    )


def dim_staff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the staff dimension: every employee with their location, without credentials."""
    return _publish_table(
        open_output_folder(spark, out_dir, "warehouse"), data_dir, "dim_staff"
    )


def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the customer dimension, with a flattened and cleaned address."""
    return _publish_table(
        open_output_folder(spark, out_dir, "warehouse"), data_dir, "dim_customer"
    )


def dim_films(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the film dimension, with category, language and the set of actor names."""
    return _publish_table(
        open_output_folder(spark, out_dir, "warehouse"), data_dir, "dim_films"
    )


def fact_rental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the rental fact table: every rental with its inventory item's film ID."""
    return _publish_table(
        open_output_folder(spark, out_dir, "warehouse"), data_dir, "fact_rental"
    )


def fact_payment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the payment fact table: payments from all months with inventory and film IDs."""
    return _publish_table(
        open_output_folder(spark, out_dir, "warehouse"), data_dir, "fact_payment"
    )


def read_published_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "dim_films",
) -> DataFrame:
    """Publish a table and read it back from CSV with its schema, as a consumer would."""
    warehouse = open_output_folder(spark, out_dir, "warehouse")
    _publish_table(warehouse, data_dir, name)
    return layout.read_published(warehouse, name)


def read_warehouse_table(
    spark: SparkSession, warehouse_dir: str, name: str
) -> DataFrame:
    """Read a published warehouse table with its declared schema."""
    return layout.read_published(VersionedFolder(spark, warehouse_dir), name)


def merge_fact_rental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rentals, returns and corrections into the stored rental fact table."""
    tables = read_tables(spark, data_dir)
    warehouse = open_output_folder(spark, out_dir, "warehouse")
    return merge.merge_rentals(warehouse, tables, tables["extract_line"])


def merge_dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming customers into the stored customer dimension."""
    tables = read_tables(spark, data_dir)
    warehouse = open_output_folder(spark, out_dir, "warehouse")
    return merge.merge_customers(warehouse, tables, tables["extract_line"])


def merge_late_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected payments into the month-partitioned payment fact table."""
    tables = read_tables(spark, data_dir)
    warehouse = open_output_folder(spark, out_dir, "warehouse")
    return merge.merge_payments(warehouse, tables, tables["extract_line"])


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the effective-dated history of each customer's home store and address."""
    history_df = history.customer_history(read_tables(spark, data_dir))
    return open_output_folder(spark, out_dir, "warehouse").save(
        "customer_history", history_df
    )


def address_roles_by_position(
    spark: SparkSession,
    data_dir: str,
    store_rows: int = geography.STORE_ROWS,
    staff_rows: int = geography.STAFF_ROWS,
) -> DataFrame:
    """Assign address roles by row position: stores first, then staff, then customers."""
    return geography.assign_address_roles(
        read_tables(spark, data_dir), store_rows, staff_rows
    )


def list_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """List each table's current paths in an output folder, plus any unreferenced subfolders."""
    folder = VersionedFolder(spark, out_dir)
    current_entries = [
        (name, path)
        for name in folder.tables()
        for path in folder.locations(name) + folder.upsert_locations(name)
    ]
    releases.finalize_releases(spark, folder.root)
    stale_paths = folder.unused_folders() + releases.list_stale_release_dirs(
        spark, folder.root
    )
    stale_entries = [(None, path) for path in stale_paths]
    return spark.createDataFrame(
        current_entries + stale_entries, "table_name string, folder string"
    )


def _publish_table(warehouse: VersionedFolder, data_dir: str, name: str) -> DataFrame:
    """Save one table, publish it as CSV and return the stored rows with their original types."""
    star_tables = build.define_star_tables(
        warehouse.spark, read_tables(warehouse.spark, data_dir)
    )
    saved_df = warehouse.save(name, star_tables[name])
    build.publish_changed(warehouse, [name])
    return saved_df

"""Bulk loading of typed source tables, with payments partitioned by month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    last_day,
    lit,
    row_number,
    when,
)

from reelmart.functions.dates import (
    month_label,
    in_date_range,
    utc_date,
    utc_month_label,
)
from reelmart.functions.numbers import total
from reelmart.operators.rows import literal_rows, replicate_rows, union_all
from reelmart.schema import PAYMENT, SOURCE_TABLES, Table
from reelmart.session import for_each_table
from reelmart.sources.extracts import extract_line
from reelmart.sources.folders import materialize
from reelmart.sources.tables import Tables, require_columns
from reelmart.sources.versioned import VersionedFolder

REJECTED_TABLE = "rejected"
REJECTED_PAYMENTS_TABLE = "rejected_payment"


def load_tables(
    tables: Tables, target: VersionedFolder, start_date: date, end_date: date
) -> None:
    """Overwrite the fifteen target tables, and write invalid rows to the `rejected` table.

    A row is rejected if a required column is null. Payments are also rejected for an out-of-range
    date or a duplicate key. Rejected rows are stored as extract lines so they can be corrected.
    """

    def load_table(name: str) -> DataFrame:
        validated_df = _validate_rows(tables[name], SOURCE_TABLES[name])
        partition_expr = None
        if name == PAYMENT.name:
            validated_df = _validate_payments(validated_df, start_date, end_date)
            partition_expr = utc_month_label("payment_date")
        transaction.replace(
            name, validated_df.filter(isnull("reason")).drop("reason"), partition_expr
        )
        return _get_rejected_rows(name, validated_df)

    with target.revise() as transaction:
        rejected_by_table = for_each_table(target.spark, SOURCE_TABLES, load_table)
        transaction.replace(REJECTED_TABLE, union_all(rejected_by_table.values()))


def summarize_load(tables: Tables, target: VersionedFolder) -> DataFrame:
    """Return the input, loaded and rejected row counts for each table."""
    metrics = ["rows_in", "rows_loaded", "rows_rejected"]

    def tag_rows(df: DataFrame, table_name: Column, metric: str) -> DataFrame:
        return df.select(table_name.alias("table_name"), lit(metric).alias("measure"))

    dfs = [tag_rows(target.read(REJECTED_TABLE), col("table_name"), "rows_rejected")]
    for name in SOURCE_TABLES:
        dfs.append(tag_rows(tables[name], lit(name), "rows_in"))
        dfs.append(tag_rows(target.read(name), lit(name), "rows_loaded"))
    table_names = literal_rows(
        target.spark, [{"table_name": name} for name in SOURCE_TABLES]
    )
    counts = [count_if(col("measure") == metric).alias(metric) for metric in metrics]
    return union_all([*dfs, table_names]).groupBy("table_name").agg(*counts)


def write_payments_by_month(
    payments: DataFrame, target: VersionedFolder, start_date: date, end_date: date
) -> None:
    """Write in-range payments partitioned by UTC month, and the rest to `rejected_payment`.

    Rows are not repartitioned by month, since that would send each month to a single task.
    """
    is_in_range = in_date_range("payment_date", start_date, end_date).eqNullSafe(True)
    with target.revise() as transaction:
        transaction.replace(
            PAYMENT.name, payments.filter(is_in_range), utc_month_label("payment_date")
        )
        transaction.replace(REJECTED_PAYMENTS_TABLE, payments.filter(~is_in_range))


def summarize_monthly_partitions(target: VersionedFolder) -> DataFrame:
    """Return statistics for each monthly partition, and for rejected payments if there are any."""
    month_end = last_day(utc_date("payment_date"))
    loaded_df = target.read(PAYMENT.name).withColumn("last_day", month_end)
    totals = (
        union_all([loaded_df, target.read(REJECTED_PAYMENTS_TABLE)])
        .groupBy("last_day")
        .agg(
            count("*").alias("payments"),
            total("amount").alias("total_amount"),
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
        )
    )
    month = coalesce(month_label("last_day"), lit(REJECTED_TABLE))
    return totals.select(month.alias("payment_month"), "*")


def _validate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Cast to the table schema and set a rejection `reason` where a required column is null."""
    require_columns(df, table.columns, table.name)
    typed_columns = [col(field.name).cast(field.dataType) for field in table.fields]
    null_checks = [when(isnull(name), f"{name} is required") for name in table.required]
    return df.select(*typed_columns, coalesce(*null_checks).alias("reason"))


def _validate_payments(
    payments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Set a rejection `reason` for out-of-range dates and all but one row per primary key.

    Only keys are shuffled to detect duplicates. The other rows keep their input order, so each
    task writes to only a few monthly partitions.
    """
    primary_key = list(PAYMENT.primary_key)
    range_check = when(
        ~in_date_range("payment_date", start_date, end_date),
        "payment_date is out of range",
    )
    payments = payments.withColumn("reason", coalesce("reason", range_check))
    is_valid = isnull("reason")
    key_counts = (
        payments.filter(is_valid).groupBy(primary_key).agg(count("*").alias("holders"))
    )
    payments = payments.join(
        materialize(key_counts.filter(col("holders") > 1)), primary_key, "left"
    )
    is_valid_and_unique = is_valid & isnull("holders")
    flagged_df = materialize(payments.filter(~is_valid_and_unique))

    is_first = (
        row_number().over(Window.partitionBy(primary_key).orderBy(PAYMENT.columns)) == 1
    )
    versions = flagged_df.filter(is_valid).groupBy(PAYMENT.columns).count()
    versions = versions.withColumn("loads", is_first)
    duplicates = replicate_rows(
        versions, col("count") - col("loads").cast("long"), "copy"
    )
    return union_all(
        [
            payments.filter(is_valid_and_unique).drop("reason"),
            versions.filter("loads"),
            duplicates.withColumn("reason", lit("key is taken")),
            flagged_df.filter(~is_valid),
        ]
    ).select(*PAYMENT.columns, "reason")


def _get_rejected_rows(name: str, validated_df: DataFrame) -> DataFrame:
    line = extract_line(SOURCE_TABLES[name].schema)
    rejected_df = validated_df.filter(isnotnull("reason"))
    return rejected_df.select(
        lit(name).alias("table_name"), "reason", line.alias("line")
    )

"""Data quality jobs for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.quality import keys, orphans, profile, rules
from reelmart.sources.inputs import read_tables
from reelmart.sources.versioned import open_output_folder


def check_unique_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count primary key and unique constraint violations, and write the duplicate keys."""
    summary, duplicates = keys.check_unique_keys(read_tables(spark, data_dir))
    open_output_folder(spark, out_dir, "quality").replace(repeated_keys=duplicates)
    return summary


def check_foreign_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count orphan rows per foreign key, and write their keys."""
    summary, orphans = keys.check_foreign_keys(read_tables(spark, data_dir))
    open_output_folder(spark, out_dir, "quality").replace(orphan_rows=orphans)
    return summary


def quarantine_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the source tables, quarantining orphan rows and their transitive dependents."""
    target = open_output_folder(spark, out_dir, "consistent")
    orphans.quarantine_orphans(read_tables(spark, data_dir), target)
    return orphans.summarize_orphans(target)


def check_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate not-null, range, allowed-value or length constraints."""
    return rules.count_rule_violations(read_tables(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the address, customer and film tables for empty, constant and sparse columns."""
    tables = read_tables(spark, data_dir)
    return profile.profile_columns(
        {
            "address": tables["address"],
            "customer_account": tables["customer"],
            "film": tables["film"],
        }
    )

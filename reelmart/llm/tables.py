"""Readers for the corpus tables in a data directory, each one Parquet file or directory.

- `documents`: `doc_id`, `text`, `source` and any other columns.
- `labels`: `doc_id`, plus `quality` and `toxic` as 0 or 1, for a subset of the documents.
- `benchmark`: `item_id` and `text` of test items.
- `pages`: `page_id`, `url` and `html`.
- `conversations`: `conv_id`, `turn`, `role` and `text`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as `doc_id`, `well_written` and `harmless`. Unknown labels are null."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id",
        (col("quality") == 1).alias("well_written"),
        (col("toxic") == 0).alias("harmless"),
    )

"""Column profiling to identify columns that the warehouse should drop or fill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, unix_micros, when
from pyspark.sql.types import AtomicType, StructField, TimestampType

from reelmart.operators.rows import (
    numbered_rows,
    explode_records,
    make_struct,
    union_all,
)
from reelmart.sources.tables import Tables


def profile_columns(tables: Tables) -> DataFrame:
    """Compute exact null, empty-string and distinct counts for each column of atomic type.

    Columns are unpivoted, so each table is read once and all columns share one shuffle.
    """
    columns = [
        (name, field)
        for name, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]

    def unpivot_table(table_name: str) -> DataFrame:
        column_structs = [
            make_struct(number=column_id, value=_cast_to_string(field))
            for column_id, (name, field) in enumerate(columns)
            if name == table_name
        ]
        return tables[table_name].select(explode_records(*column_structs))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    value_counts = (
        union_all(map(unpivot_table, tables)).groupBy("number", "value").count()
    )
    column_stats = value_counts.groupBy("number").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(isnull("value")).alias("null_count"),
        count_rows_where(col("value") == "").alias("empty_count"),
        count_if(col("value") != "").alias("distinct_count"),
    )
    labels = [
        {"table_name": name, "column_name": field.name} for name, field in columns
    ]
    labels_df = numbered_rows(value_counts.sparkSession, labels, "number")
    cardinality = col("distinct_count")
    classification = (
        when(cardinality == 0, "no_values")
        .when(cardinality == 1, "constant")
        .otherwise("varied")
    )
    profile = labels_df.join(column_stats, "number", "left").drop("number").fillna(0)
    return profile.withColumn("verdict", classification)


def _cast_to_string(field: StructField) -> Column:
    # Use epoch microseconds because local timestamps are ambiguous when daylight saving time ends.
    is_timestamp = field.dataType == TimestampType()
    return (unix_micros(field.name) if is_timestamp else col(field.name)).cast("string")

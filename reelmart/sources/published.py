"""Read and write published warehouse tables as UTF-8 CSV with a header (RFC 4180).

Each table is a directory, `<root>/<name>.csv`, that contains only its latest complete version.
Whitespace is preserved, quotes are escaped by doubling, arrays are JSON and timestamps are UTC.
The round trip is lossless, except that nulls and empty strings are both written as empty fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from reelmart.functions.dates import utc_text
from reelmart.operators.rows import quoted_col
from reelmart.schema import TEXT, optional
from reelmart.sources import folders
from reelmart.sources.releases import StagedRelease, finalize_releases

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(staged: StagedRelease, name: str, df: DataFrame, label: str = "") -> None:
    """Stage a table as CSV files that replace the previous version when the release commits."""
    csv_df = df.withColumns(
        {field.name: _to_text(field) for field in _fields_needing_conversion(df.schema)}
    )
    csv_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(
        staged.path(f"{name}.csv", label)
    )


def read_csv(
    spark: SparkSession, root: str, name: str, schema: StructType
) -> DataFrame:
    """Read a published table with `schema`, failing on a header mismatch or malformed record.

    Only string columns can contain newlines, so tables without any are read with `multiLine`
    disabled, which keeps their files splittable.
    """
    finalize_releases(spark, root)
    path = f"{root}/{name}.csv"
    header = folders.read_first_line(
        spark, folders.find_first_match(spark, f"{path}/part-*")
    )
    if header != ",".join(schema.names):
        raise ValueError(
            f"{name} has the columns {header}, not {','.join(schema.names)}"
        )
    converted_fields = _fields_needing_conversion(schema)
    csv_fields = [
        optional(field.name, TEXT) if field in converted_fields else field
        for field in schema
    ]
    has_string_columns = any(field.dataType == TEXT for field in schema)
    reader = spark.read.schema(StructType(csv_fields)).options(**_CSV_OPTIONS)
    csv_df = reader.csv(
        path, multiLine=has_string_columns, enforceSchema=False, mode="FAILFAST"
    )
    return csv_df.withColumns(
        {field.name: _from_text(field) for field in converted_fields}
    )


def _fields_needing_conversion(schema: StructType) -> list[StructField]:
    """Return the fields that Spark can't write to CSV, or would write in the session time zone."""
    return [
        field
        for field in schema
        if isinstance(field.dataType, ArrayType | TimestampType)
    ]


def _to_text(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return to_json(quoted_col(field.name))
    return utc_text(quoted_col(field.name))


def _from_text(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return from_json(quoted_col(field.name), field.dataType, {"mode": "FAILFAST"})
    return quoted_col(field.name).cast(field.dataType)

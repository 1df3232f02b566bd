"""Helpers for building small test datasets. All data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_type

from reelmart.sources.tables import FILE_SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


_DEFAULT_VALUES = {
    IntegralType: 1,
    StringType: "x",
    BooleanType: True,
    DecimalType: "1.00",
    DateType: date(2022, 1, 1),
    TimestampType: "2022-01-01",
    ArrayType: [],
}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build dicts keyed by the space-separated `columns`. Timestamps and decimals may be strings."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_file(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file of a data folder.

    If omitted, the first column defaults to the 1-based row number, and other non-nullable columns
    get a default value for their type.
    """
    schema = FILE_SCHEMAS[name]
    records = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, records), path)


def write_folder(folder: Path, **files: Iterable[Mapping]) -> str:
    """Write a complete data folder, with empty tables for any files not provided."""
    for name in FILE_SCHEMAS.keys() | files.keys():
        write_file(folder / f"{name}.parquet", name, files.get(name, []))
    return str(folder)


def _to_arrow_table(schema: StructType, rows: list[Mapping]) -> pa.Table:
    columns = [
        pa.array(
            [_get_field_value(row, field) for row in rows],
            to_arrow_type(field.dataType),
        )
        for field in schema
    ]
    return pa.table(columns, schema.names)


def _get_field_value(row: Mapping, field: StructField) -> object:
    default = next(
        (
            v
            for dtype, v in _DEFAULT_VALUES.items()
            if isinstance(field.dataType, dtype)
        ),
        None,
    )
    value = row.get(field.name, None if field.nullable else default)
    if isinstance(value, str) and isinstance(field.dataType, TimestampType):
        return at(value)
    if isinstance(value, str) and isinstance(field.dataType, DecimalType):
        return Decimal(value)
    return value

"""Validate a delivery and compare it with stored data before merging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    equal_null,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from reelmart.functions.fields import NULL_FIELD, decode_field, is_well_formed
from reelmart.operators.rows import explode_records, make_struct
from reelmart.operators.versions import get_latest_records
from reelmart.plans.quality.rules import get_value_rules
from reelmart.schema import Table
from reelmart.sources.extracts import split_fields


def find_invalid_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Return every field that violates a rule, skipping lines with the wrong field count."""
    field_checks = []
    for position, field in enumerate(table.fields):
        raw = get("fields", position)
        rule = _first_violated_rule(raw, table, field)
        field_checks.append(
            make_struct(column_name=field.name, rule=rule, raw_value=raw)
        )
    return (
        lines.select("line_id", split_fields("line").alias("fields"))
        .filter(size("fields") == len(table.fields))
        .select("line_id", explode_records(*field_checks))
        .filter(isnotnull("rule"))
    )


def diff_against_stored(
    incoming: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Label each key `new`, `same`, `changed` or `not_sent` using its latest incoming record."""
    keys = list(table.primary_key)
    value_columns = [name for name in table.columns if name not in keys]
    latest_records = get_latest_records(incoming, keys, ["last_update", "line_id"])
    joined = latest_records.select(
        *keys, "line_id", struct(*value_columns).alias("sent")
    ).join(stored.select(*keys, struct(*value_columns).alias("stored")), keys, "full")
    is_matched = isnotnull("sent") & isnotnull("stored")
    changed_columns = [
        when(is_matched & ~equal_null(f"sent.{name}", f"stored.{name}"), name)
        for name in value_columns
    ]
    status = (
        when(isnull("stored"), "new")
        .when(isnull("sent"), "not_sent")
        .when(size("changed_columns") == 0, "same")
        .otherwise("changed")
    )
    joined = joined.withColumn(
        "changed_columns", array_compact(array(*changed_columns))
    )
    return joined.select(*keys, status.alias("status"), "changed_columns", "line_id")


def _first_violated_rule(raw: Column, table: Table, field: StructField) -> Column:
    value = decode_field(raw, field.dataType)
    parse_error = lit("type")
    if isinstance(field.dataType, NumericType):
        parse_error = when(is_well_formed(raw, field.dataType), "width").otherwise(
            parse_error
        )
    violation = when(raw == NULL_FIELD, None if field.nullable else "not_null")
    violation = violation.when(value.isNull(), parse_error)
    for rule in get_value_rules(table):
        if rule.column == field.name:
            violation = violation.when(rule.is_broken_by(value), rule.name)
    return violation

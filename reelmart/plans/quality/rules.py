"""Column-level validation rules: not-null, range, allowed-value and length constraints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, length, rtrim

from reelmart import schema
from reelmart.operators.rows import explode_records, make_struct, union_all
from reelmart.schema import Table
from reelmart.sources.tables import Tables


@dataclass(frozen=True)
class Rule:
    """A single-column constraint. As with a SQL CHECK constraint, a null result passes."""

    name: str
    column: str
    is_broken_by: Callable[[Column], Column]

    def is_broken(self) -> Column:
        return self.is_broken_by(col(self.column))


_VALUE_RULES = {
    "film": [
        Rule(
            "year_range",
            "release_year",
            lambda year: ~year.between(
                schema.FIRST_RELEASE_YEAR, schema.LAST_RELEASE_YEAR
            ),
        ),
        Rule("rating_list", "rating", lambda rating: ~rating.isin(*schema.RATINGS)),
    ],
    "language": [
        Rule(
            "width",
            "name",
            lambda name: length(rtrim(name)) > schema.LANGUAGE_NAME_WIDTH,
        )
    ],
}


def get_not_null_rules(table: Table) -> list[Rule]:
    return [Rule("not_null", name, isnull) for name in table.required]


def get_value_rules(table: Table) -> list[Rule]:
    return _VALUE_RULES.get(table.name, [])


def count_rule_violations(tables: Tables) -> DataFrame:
    """Count the rows that violate each rule, reading each source table once."""

    def count_table_violations(table: Table) -> DataFrame:
        rule_counts = [
            make_struct(
                table_name=table.name,
                column_name=rule.column,
                rule=rule.name,
                rows_checked=count("*"),
                breaches=count_if(rule.is_broken()),
            )
            for rule in get_not_null_rules(table) + get_value_rules(table)
        ]
        return tables[table.name].select(explode_records(*rule_counts))

    return union_all(map(count_table_violations, schema.SOURCE_TABLES.values()))

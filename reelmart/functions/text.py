"""String helpers for name formatting, comma-separated lists and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    transform,
    upper,
    when,
)

LIST_SEPARATOR = ", "
WORD = r"[\p{L}\p{Nd}]+"


def full_name() -> Column:
    """Concatenate `first_name` and `last_name` with a space; null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters, including after a hyphen or apostrophe (unlike `initcap`)."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = transform(
        tokens,
        lambda token: when(token.rlike(r"\A\p{L}"), capitalize(token)).otherwise(token),
    )
    return array_join(capitalized, "")


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def concat_non_null(*cols: Column | str) -> Column:
    """Concatenate the non-null values with commas; null if all values are null."""
    return when(coalesce(*cols).isNotNull(), concat_ws(LIST_SEPARATOR, *cols))


def group_concat(text: Column | str, distinct: bool = False) -> Column:
    """Aggregate non-null strings into a sorted, comma-separated list; null if there are none."""
    values = sort_array(collect_set(text) if distinct else collect_list(text))
    return when(size(values) > 0, array_join(values, LIST_SEPARATOR))


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of letters and digits, preserving order and case."""
    return regexp_extract_all(text, lit(WORD), 0)

r"""Encode and decode individual fields of the tab-separated extract format.

A field that is exactly `\N` is null and an empty field is an empty string. Otherwise `\\`, `\t`,
`\n` and `\r` are escapes for backslash, tab, line feed and carriage return. Spark's CSV reader
would conflate nulls with empty strings and leave escapes undecoded, and its casts trim and coerce
malformed input, so each field is validated against its type's exact format before casting.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from reelmart.functions.dates import utc_text

NULL_FIELD = r"\N"

_ESCAPES = (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"))

# Raw fields never contain tabs, so a tab plus a letter is a safe placeholder for a decoded
# backslash or tab while other escapes are replaced. This prevents decoding `\\n` as a line feed.
_UNESCAPES = (
    (r"\\", "\tb"),
    (r"\t", "\tt"),
    (r"\n", "\n"),
    (r"\r", "\r"),
    ("\tb", "\\"),
    ("\tt", "\t"),
)

# Possessive quantifiers keep Java's regex engine from recursing on long values.
_QUOTED_ELEMENT = r'"(?:[^"\\]++|\\["\\])*+"'
_BARE_ELEMENT = r'[^\s,{}"\\]++'
_ELEMENT = rf"(?:{_QUOTED_ELEMENT}|NULL(?=[,}}])|(?!(?i:null)[,}}]){_BARE_ELEMENT})"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET = r"[+-](?:0[0-9]|1[0-5])"
_TYPE_PATTERNS = {
    IntegralType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(?:\.[0-9]{1,2})?",
    BooleanType: r"[tf]",
    BinaryType: r"\\\\?x(?:[0-9a-f]{2})*+",
    DateType: _DAY,
    TimestampType: f"{_DAY} {_TIME}{_OFFSET}",
    ArrayType: rf"\{{(?:{_ELEMENT}(?:,{_ELEMENT})*+)?\}}",
}


def encode_field(value: Column, data_type: DataType) -> Column:
    """Serialize a typed value to the extract format."""
    match data_type:
        case StringType():
            text = _apply_replacements(value, _ESCAPES)
        case ArrayType():
            text = _apply_replacements(
                format_array_literal(value.cast("array<string>")), _ESCAPES
            )
        case BinaryType():
            text = concat(lit(r"\\x"), translate(F.hex(value), "ABCDEF", "abcdef"))
        case BooleanType():
            text = when(value, "t").when(~value, "f")
        case TimestampType():
            text = utc_text(value)
        case _:
            text = value.cast("string")
    return coalesce(text, lit(NULL_FIELD))


def decode_field(raw: Column, data_type: DataType) -> Column:
    """Parse a raw field as `data_type`, returning null for the null marker or invalid input."""
    match data_type:
        case StringType():
            return when(raw != NULL_FIELD, _unescape(raw))
        case ArrayType():
            value = _parse_array_literal(_unescape(raw))
        case BinaryType():
            value = unhex(substring_index(raw, "x", -1))
        case _:
            value = raw.try_cast(data_type)
    return when(is_well_formed(raw, data_type), value)


def is_well_formed(raw: Column, data_type: DataType) -> Column:
    """Check whether a raw field matches its type's format. The value may still be out of range."""
    pattern = next(
        regex for cls, regex in _TYPE_PATTERNS.items() if isinstance(data_type, cls)
    )
    text = _unescape(raw) if isinstance(data_type, ArrayType) else raw
    return text.rlike(rf"\A(?:{pattern})\z")


def format_array_literal(elements: Column) -> Column:
    """Format a string array as `{a,"b c",NULL}`, quoting elements only when required."""

    def format_element(element: Column) -> Column:
        escaped = _apply_replacements(element, (("\\", r"\\"), ('"', r"\"")))
        is_bare = element.rlike(rf"\A(?!(?i:null)\z){_BARE_ELEMENT}\z")
        return when(is_bare, element).otherwise(concat(lit('"'), escaped, lit('"')))

    body = array_join(transform(elements, format_element), ",", "NULL")
    return concat(lit("{"), body, lit("}"))


def _parse_array_literal(text: Column) -> Column:
    def parse_element(element: Column) -> Column:
        content = element.substr(lit(2), length(element) - 2)
        unescaped = regexp_replace(content, r'\\(["\\])', "$1")
        return when(element.startswith('"'), unescaped).when(element != "NULL", element)

    raw_elements = regexp_extract_all(
        text, lit(f"{_QUOTED_ELEMENT}|{_BARE_ELEMENT}"), 0
    )
    return transform(raw_elements, parse_element)


def _unescape(raw: Column) -> Column:
    return when(raw.contains("\\"), _apply_replacements(raw, _UNESCAPES)).otherwise(raw)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text

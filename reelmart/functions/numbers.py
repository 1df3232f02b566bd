"""Exact arithmetic on monetary amounts and integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, rlike, trim, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the `MONEY` type used in reports, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(MONEY)


def widen_for_sum(amount: Column | str) -> Column:
    """Widen an amount to a decimal precision of at least 8.

    Spark adds 10 digits of precision to a sum, so 8 is the smallest precision whose sum covers the
    range of `MONEY`, and also the largest that Spark still sums using 64-bit integers.
    """
    return coalesce(amount, lit(None).cast("decimal(8,2)"))


def total(amount: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum, returning 0.00 for empty input."""
    return to_money(F.sum(widen_for_sum(amount)))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without using floating point."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def whole_number(text: Column | str) -> Column:
    """Parse ASCII digits with optional sign and space padding as a bigint, or return null."""
    return when(rlike(text, lit(r"\A *[+-]?[0-9]+ *\z")), trim(text).try_cast("long"))

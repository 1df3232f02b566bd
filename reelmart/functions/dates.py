"""Date and duration helpers. Days and months use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    transform,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from reelmart.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    return month_start(day, 1) - timedelta(days=1)


def months_in_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month that overlaps the inclusive date range."""
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [month_start(start_date, offset) for offset in range(num_months)]


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor_div(unix_micros(instant), to_micros(width))


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Truncate a timestamp to its UTC month: a cheap grouping key to format after aggregation."""
    return trunc(utc_date(instant), "month")


def utc_text(instant: Column | str) -> Column:
    """An instant as `2022-03-01 09:30:00.25+00`; a fraction of zero is left out."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = epoch + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
    return concat(utc_ntz.cast("string"), lit("+00"))


def month_label(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`, e.g. `2022-03`."""
    return date_format(day, "yyyy-MM")


def utc_month_label(instant: Column | str) -> Column:
    return month_label(utc_date(instant))


def in_date_range(instant: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in the inclusive date range. Supports predicate pushdown."""
    end_exclusive = utc_midnight(end_date + timedelta(days=1))
    return (col(instant) >= utc_midnight(start_date)) & (col(instant) < end_exclusive)


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day in the inclusive range, or no rows if the end precedes the start."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date))
    return explode(
        when(start_date <= end_date, transform(epoch_days, date_from_unix_date))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_days(duration_micros: Column) -> Column:
    """Convert microseconds to 24-hour days, truncating any partial day."""
    return call_function("div", duration_micros, lit(MICROS_PER_DAY))


def overdue_micros(start: Column | str, end: Column | str, allowed_days: str) -> Column:
    """Return the microseconds elapsed beyond `allowed_days`; 0 if not overdue or `end` is null."""
    allowed_micros = col(allowed_days).cast("long") * MICROS_PER_DAY
    return greatest(micros_between(start, end) - allowed_micros, lit(0))


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer `yyyyMMdd` key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def period_label(day: Column | str, part: Column) -> Column:
    """Format the year and a date part, such as month or quarter, without padding: `2022-1`."""
    return concat(F.year(day).cast("string"), lit("-"), part.cast("string"))

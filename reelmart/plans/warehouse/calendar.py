"""The date dimension and the mapping from timestamps to its dates."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    when,
    year,
)

from reelmart.functions.dates import (
    date_key,
    explode_date_range,
    in_date_range,
    period_label,
    utc_date,
)
from reelmart.operators.rows import with_placeholder


def day_attributes(date_col: str) -> dict[str, Column]:
    """Return the calendar attributes of a date column. Weekdays are numbered from Monday = 0."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "dow": weekday(date_col),
        "dow_name": date_format(date_col, "EEEE"),
        "month_name": date_format(date_col, "MMMM"),
        "quarter": quarter(date_col),
        "y-m": period_label(date_col, month(date_col)),
        "y-q": period_label(date_col, quarter(date_col)),
    }


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range, plus a sentinel date for unknown values."""

    first_day: date = date(2022, 1, 1)
    last_day: date = date(2025, 12, 31)
    unknown_day: date = date(1900, 1, 1)

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, one row per day. `unknown_day` also gets regular attributes."""
        days = explode_date_range(lit(self.first_day), lit(self.last_day))
        dates = spark.range(1, numPartitions=1).select(days.alias("fdate"))
        return (
            with_placeholder(dates, fdate=self.unknown_day)
            .select(date_key("fdate").alias("date_id"), "fdate")
            .withColumns(day_attributes("fdate"))
        )

    def covers(self, timestamp_col: str) -> Column:
        return in_date_range(timestamp_col, self.first_day, self.last_day)

    def day_of(self, timestamp_col: str) -> Column:
        """Map a timestamp to `fdate`: its UTC date, or `unknown_day` if null or out of range."""
        return when(self.covers(timestamp_col), utc_date(timestamp_col)).otherwise(
            self.unknown_day
        )


CALENDAR = Calendar()

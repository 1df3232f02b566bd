"""Rental return patterns and overlap detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from reelmart.functions.dates import MICROS_PER_DAY, micros_between
from reelmart.operators.ordered import Groups, max_before, sum_before
from reelmart.operators.rows import make_struct
from reelmart.plans.warehouse.calendar import CALENDAR, Calendar
from reelmart.sources.tables import Tables

_MAX_TIMESTAMP = 2**63 - 1

# Tie-break order for events: a return frees the copy for a rental with the same timestamp.
_RETURN, _HANDOVER, _LOAN = 0, 1, 2


def join_rentals_to_inventory(tables: Tables) -> DataFrame:
    """Inner-join rentals to inventory, adding `film_id` and `store_id`."""
    return tables["rental"].join(
        tables["inventory"].drop("last_update"), "inventory_id"
    )


def count_returns_by_calendar(
    rentals: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate rental count and mean duration by rental month, return month and return weekday.

    Open rentals use the calendar's unknown day as their return date.
    """
    dates = calendar.dimension(rentals.sparkSession).select("fdate", "y-m", "dow_name")
    duration_days = micros_between("rental_date", "return_date") / MICROS_PER_DAY
    daily_totals = rentals.groupBy(
        calendar.day_of("rental_date").alias("rental_day"),
        calendar.day_of("return_date").alias("return_day"),
    ).agg(
        count("*").alias("rentals"),
        count("return_date").alias("returned"),
        F.sum(duration_days).alias("days_kept"),
    )
    return (
        daily_totals.join(
            dates.toDF("rental_day", "rental_month", "rental_dow_name"), "rental_day"
        )
        .join(dates.toDF("return_day", "return_month", "return_dow_name"), "return_day")
        .groupBy("rental_month", "return_month", "return_dow_name")
        .agg(
            F.sum("rentals").alias("rentals"),
            try_divide(F.sum("days_kept"), F.sum("returned")).alias("mean_days_kept"),
        )
    )


def find_overlapping_rentals(rentals: DataFrame) -> DataFrame:
    """Find rentals that started while earlier rentals of the copy were open, without a self-join.

    A sweep line over each copy's rental and return events counts the open rentals. The earliest
    open rental is always one that ends after all preceding rentals. Such a rental becomes the first
    blocker either when it starts or at a handover event, when the last preceding rental ends.
    """
    inventory_groups = Groups.measure(rentals, "inventory_id")
    start = col("start")
    end = col("end")
    max_prior_end = col("reach")
    intervals = rentals.select(
        "inventory_id",
        "rental_id",
        unix_micros("rental_date").alias("start"),
        coalesce(unix_micros("return_date"), lit(_MAX_TIMESTAMP)).alias("end"),
    )
    intervals = inventory_groups.scan(
        intervals, ["start", "rental_id"], reach=max_before(end)
    )

    can_block = end > start
    extends_max_end = end > greatest(start, max_prior_end)
    is_blocked = (max_prior_end > start).eqNullSafe(True)
    candidate_events = array(
        make_struct(
            at=start,
            step=_LOAN,
            change=can_block.cast("int"),
            leads=extends_max_end & ~is_blocked,
        ),
        when(
            extends_max_end & is_blocked,
            make_struct(at=max_prior_end, step=_HANDOVER, change=0, leads=True),
        ),
        when(can_block, make_struct(at=end, step=_RETURN, change=-1, leads=False)),
    )
    events = intervals.select(
        "inventory_id", "rental_id", "start", inline(candidate_events)
    )
    with_blockers = inventory_groups.scan(
        events.filter(isnotnull("step")),
        ["at", "step", "rental_id"],
        blockers=sum_before(col("change")),
        leader=max_before(when(col("leads"), struct("start", "rental_id"))),
    )
    return with_blockers.filter((col("step") == _LOAN) & (col("blockers") > 0)).select(
        "rental_id",
        "inventory_id",
        "blockers",
        col("leader.rental_id").alias("first_blocker_id"),
    )

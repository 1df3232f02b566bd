"""Date constants for the reporting period, January to July 2022.

Jobs use these as defaults, which can be overridden by arguments. Nothing reads the wall clock, so
results are reproducible regardless of when a job runs.
"""

from datetime import UTC, date, datetime

FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2022, 7, 31)

# Accounting close timestamps for the first half-year and the full period.
HALF_YEAR_CLOSE = datetime(2022, 7, 1, tzinfo=UTC)
CLOSE = datetime(2022, 8, 1, tzinfo=UTC)

# Effective dates for issuing loyalty rewards and applying pending edits.
REWARDS_DAY = date(2022, 6, 15)
MAINTENANCE_CLOCK = datetime(2022, 8, 3, tzinfo=UTC)

"""Default dates and thresholds for jobs. No job reads the system clock."""

from datetime import date, datetime, timedelta

RUN_DATE = date(2025, 8, 1)

# Source freshness thresholds: the time since the last load beyond which a warning or an error is reported.
WARN_AFTER = timedelta(days=7)
ERROR_AFTER = timedelta(days=30)

FIRST_SALES_DAY = date(2025, 2, 1)
LAST_SALES_DAY = date(2025, 7, 31)

# The weather feed runs weekly, starting on the first Monday on or after this date.
WEATHER_START = date(2025, 1, 1)
WEATHER_RUN_DATE = date(2025, 8, 4)

# Cutoffs at which jobs split their input into an initial load and an incremental load.
SECOND_CLINIC_LOAD = datetime(2025, 6, 1)
SECOND_WEATHER_LOAD = datetime(2025, 5, 1)

"""Day-first date parsing and calendar arithmetic.

All timestamps are wall-clock times (`timestamp_ntz`), so no result depends on the session time zone.
Parsing never fails a job: invalid text yields null, and `DateFormat.fault` reports the reason.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_sub,
    lit,
    regexp_extract,
    regexp_replace,
    trunc,
    weekday,
    when,
)

from quayside.functions.missing import is_missing
from quayside.functions.text import matches

_YEAR = "(?:19|20)[0-9]{2}"


@dataclass(frozen=True)
class DateFormat:
    """A `d/m/yyyy` date (1900 to 2099, zero-padding optional) followed by a time matching the `clock` regex."""

    clock: str

    def day(self, text: Column) -> Column:
        """Parse the text as a date, or return null if it is invalid."""
        return self.time(text).cast("date")

    def time(self, text: Column) -> Column:
        """Parse the text as a `timestamp_ntz`, or return null if it is invalid."""
        # The `.*` branch rewrites non-matching text to "--", which casts to null.
        pattern = (
            rf"(?s)\A(?:([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})({self.clock})\z|.*)"
        )
        return regexp_replace(text, pattern, "$3-$2-$1$4").try_cast("timestamp_ntz")

    def fault(self, text: Column) -> Column:
        """Return the parse error: `missing`, `bad_format` or `impossible` (e.g. 31 February). Null if valid."""
        return (
            when(self.time(text).isNotNull(), None)
            .when(is_missing(text), "missing")
            .when(
                matches(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + self.clock),
                "impossible",
            )
            .otherwise("bad_format")
        )


DAY_FORMAT = DateFormat(clock="")
TIME_FORMAT = DateFormat(clock=" [0-9]{1,2}:[0-9]{2}")


def parse_iso_day(text: Column) -> Column:
    """Parse a `yyyy-mm-dd` date in the years 1900 to 2099, or return null."""
    return regexp_extract(text, rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z", 0).try_cast(
        "date"
    )


def format_day(day: Column) -> Column:
    """Format the date as zero-padded `dd/mm/yyyy`."""
    return date_format(day, "dd/MM/yyyy")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def month_start(day: Column) -> Column:
    """Return the first day of the month containing `day`."""
    return trunc(day, "month")


def previous_month_start(day: Column) -> Column:
    """Return the first day of the previous month, which is the default start date of an export."""
    return add_months(month_start(day), -1)


def mondays_between(start: date, end: date) -> list[date]:
    """List the Mondays from `start` to `end`, inclusive."""
    monday = start + timedelta(days=-start.weekday() % 7)
    return [
        monday + timedelta(days=offset)
        for offset in range(0, (end - monday).days + 1, 7)
    ]

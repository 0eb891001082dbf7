"""Date and time parsing for drifting landing formats.

Parsing uses ``try_to_timestamp`` / ``try_to_date`` so that text that does
not fit a pattern gives null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order date text drifts between landing files; the first pattern that reads
# the whole text wins: ISO local time with offset, day-first with minutes
# (UTC), day-first date only (UTC midnight).
ORDER_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ssXXX", "dd-MM-yyyy HH:mm", "dd-MM-yyyy")

# Strict calendar dates of the customer feed.
ISO_DATE_FORMAT = "yyyy-MM-dd"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Days per year used for ages: floor(days / 365.25), not calendar age.
DAYS_PER_YEAR = 365.25


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Text shapes of the order time formats, tested before parsing so that a
# parse is only attempted with the pattern that can read the text (failed
# parse attempts are far more expensive than a regex test).
ORDER_TIME_SHAPES = {
    "yyyy-MM-dd HH:mm:ssXXX": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)$",
    "dd-MM-yyyy HH:mm": r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}$",
    "dd-MM-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$",
}


def parse_timestamp(c, formats=ORDER_TIME_FORMATS) -> Column:
    """First format that parses the whole text, else null (session zone UTC).

    Known formats are dispatched by text shape; a text of the right shape
    that is not a real date (such as 31-02-2024) falls through to the next
    format, as a plain first-match would."""
    col = _col(c)
    attempts = []
    for fmt in formats:
        parsed = F.try_to_timestamp(col, F.lit(fmt))
        shape = ORDER_TIME_SHAPES.get(fmt)
        attempts.append(F.when(col.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)


def strict_date(c) -> Column:
    """A date written exactly ``yyyy-MM-dd`` (4-2-2 digits), else null."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_SHAPE), F.try_to_date(col, ISO_DATE_FORMAT))


def age_years(born, on) -> Column:
    """``floor(days between / 365.25)`` as int; null when either is null."""
    return F.floor(F.datediff(_col(on), _col(born)) / F.lit(DAYS_PER_YEAR)).cast("int")


def tenure_days(since, on) -> Column:
    """Days from ``since`` to ``on``."""
    return F.datediff(_col(on), _col(since))


def within_last(c, interval: str, now) -> Column:
    """True when ``c`` is strictly later than ``now - interval`` and not later
    than ``now``.  ``interval`` is Spark interval text such as ``'7 days'``."""
    col = _col(c)
    now_col = F.lit(now).cast("timestamp") if not isinstance(now, Column) else now
    return (col > now_col - F.expr(f"INTERVAL {interval}")) & (col <= now_col)


def utc_month(c) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")

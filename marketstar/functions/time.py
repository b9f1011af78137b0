"""Zone-free timestamp handling.

Order times arrive as text without a zone and stay zone-free (TIMESTAMP_NTZ)
throughout, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout, yyyy-MM-dd HH:mm:ss, as a full-string pattern:
# four-digit year, two-digit month and day, hours 00-23, minutes and seconds 00-59.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; anything else gives NULL.

    Other layouts, blanks, stray spaces and impossible dates (30 February) all
    become NULL; no exception is raised, so a bad row is kept with a NULL time.
    The pattern enforces the exact layout; the zone-free cast then rejects
    impossible dates. Both run in generated code, and the cast never consults
    the session time zone, so wall-clock times inside a daylight-saving gap
    survive unchanged.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's month, as TIMESTAMP_NTZ; NULL stays NULL."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def month_label(ts: Column) -> Column:
    """The month as ``yyyy-MM`` text; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed 24-hour periods from ``start`` to ``end``, rounded down.

    One hour before ``start`` gives -1; two hours across midnight give 0.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(MICROS_PER_DAY)
    # (m - pmod(m, day)) is an exact multiple of a day, so this is floor division.
    return ((micros - F.pmod(micros, day)) / day).cast("int")

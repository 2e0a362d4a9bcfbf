"""Service-day times.

GTFS times count from the start of the service day and may pass 24:00 (a
night trip at 25:30:00 runs at 01:30 the next calendar day but belongs to the
previous service day). They are therefore durations, not times of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highest hour a stop time may carry and still be plausible: 23:59:59 of the
# following day.
MAX_SERVICE_HOUR = 47

# One or two hour digits, then minutes and seconds 00-59, and nothing else.
# ``\z`` rather than ``$``: Java's ``$`` also matches before a final newline.
SERVICE_TIME_PATTERN = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _interval_from_parts(raw: Column) -> Column:
    parts = F.split(raw, ":")
    return F.make_dt_interval(
        F.lit(0), parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("decimal(18,6)")
    ).cast("interval hour to second")


def service_interval(c: str | Column, name: str | None = None) -> Column:
    """``H:MM:SS`` or ``HH:MM:SS`` text as an ``INTERVAL HOUR TO SECOND``
    since service-day start; hours may exceed 24 (and 47). Text that does not
    read so fails the job; NULL stays NULL. Built arithmetically from the
    validated parts, which is cheaper than a general interval parse."""
    raw = _col(c)
    typed = F.when(raw.rlike(SERVICE_TIME_PATTERN), _interval_from_parts(raw))
    message = F.concat(F.lit(f"{name or c}: not a service-day time: '"), raw, F.lit("'"))
    return F.coalesce(typed, F.when(raw.isNotNull(), F.raise_error(message)))


def lenient_service_interval(c: str | Column) -> Column:
    """Like :func:`service_interval` but NULL for unreadable text, for audits
    over every operator's rows where bad values are expected."""
    raw = _col(c)
    return F.when(raw.rlike(SERVICE_TIME_PATTERN), _interval_from_parts(raw))


def interval_seconds(c: str | Column) -> Column:
    """Whole seconds of a day-time interval."""
    return _col(c).cast("bigint")


def service_hour(interval: str | Column) -> Column:
    """Hour bucket of a service-day time. Buckets do not wrap at midnight:
    25:30 is hour 25, distinct from 01:30."""
    return F.floor(interval_seconds(interval) / F.lit(3600)).cast("bigint")


def is_invalid_service_time(c: str | Column, max_hour: int = MAX_SERVICE_HOUR) -> Column:
    """True when the text is not a well-formed service-day time up to
    ``max_hour``; NULL for NULL text. Only the hour digits of text that
    passed the pattern are ever typed."""
    raw = _col(c)
    well_formed = raw.rlike(SERVICE_TIME_PATTERN)
    hour = F.split_part(raw, F.lit(":"), F.lit(1)).try_cast("int")
    return ~well_formed | (well_formed & (hour > F.lit(max_hour)))

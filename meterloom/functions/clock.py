"""Date and time arithmetic in standard time (fixed UTC+1), with conversions to and from Spanish local time.

``date_trunc``, ``date_format`` and ``timestampdiff`` are deliberately avoided: they interpret ``timestamp_ntz``
values in the session time zone, where times inside a daylight saving time (DST) gap do not exist.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CIVIL_ZONE = "Europe/Madrid"
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_STANDARD_OFFSET_SECONDS = 3600
_EPOCH = "1970-01-01"


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def weeks(count: Column | int) -> Column:
    """Return an interval of ``count`` weeks."""
    return hours(HOURS_PER_WEEK) * count


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return F.floor((end - start).cast("bigint") / SECONDS_PER_HOUR)


def start_of_day(day: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return day.cast("date").cast("timestamp_ntz")


def month_start(dt: Column) -> Column:
    return F.trunc(dt.cast("date"), "month")


def is_weekend(dt: Column) -> Column:
    return F.weekday(dt.cast("date")) >= 5


def time_in_week(dt: Column) -> Column:
    """Return the offset from Monday 00:00. Offsets match if and only if times are a whole number of weeks apart."""
    return dt - start_of_day(F.trunc(dt.cast("date"), "week"))


def time_in_hour(dt: Column) -> Column:
    """Return the offset within the hour. Offsets match if and only if times are a whole number of hours apart."""
    return dt - start_of_day(dt) - hours(F.hour(dt))


def is_on_the_hour(dt: Column) -> Column:
    return time_in_hour(dt) == hours(0)


def to_standard_time(local_time: Column, dst_flag: Column) -> Column:
    """Convert a reported local time to standard time, subtracting an hour when ``dst_flag`` is exactly 1."""
    return local_time - hours(dst_flag.eqNullSafe(1).cast("int"))


def summer_flag(dt: Column) -> Column:
    """Return 1 if DST is in effect at standard time ``dt``, else 0."""
    instant = _to_instant(dt)
    offset = F.unix_seconds(F.from_utc_timestamp(instant, CIVIL_ZONE)) - F.unix_seconds(
        instant
    )
    return (offset > _STANDARD_OFFSET_SECONDS).cast("int")


def civil_time(dt: Column) -> Column:
    """Convert standard time ``dt`` to local time."""
    return dt + hours(summer_flag(dt))


def civil_date(dt: Column) -> Column:
    """Return the local date at standard time ``dt``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(_to_instant(dt), CIVIL_ZONE))
    return F.date_from_unix_date(
        F.floor(local_seconds / (HOURS_PER_DAY * SECONDS_PER_HOUR)).cast("int")
    )


def civil_day_hours(day: Column) -> Column:
    """Return the number of hours in a local date: 23 or 25 on DST transition days, else 24."""

    def midnight_to_utc(date: Column) -> Column:
        return F.convert_timezone(F.lit(CIVIL_ZONE), F.lit("UTC"), start_of_day(date))

    return hours_between(
        midnight_to_utc(day), midnight_to_utc(F.date_add(day, 1))
    ).cast("int")


def instant_to_standard_time(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to standard time, truncated to seconds."""
    return start_of_day(F.lit(_EPOCH)) + F.expr("INTERVAL 1 SECOND") * (
        F.unix_seconds(instant) + _STANDARD_OFFSET_SECONDS
    )


def _to_instant(dt: Column) -> Column:
    since_epoch = dt - start_of_day(F.lit(_EPOCH))
    return F.timestamp_seconds(since_epoch.cast("bigint") - _STANDARD_OFFSET_SECONDS)

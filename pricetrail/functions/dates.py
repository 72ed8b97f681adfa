"""Calendar arithmetic on DATE and TIMESTAMP_NTZ values.

Nothing here depends on the session time zone. That rules out Spark's `date_trunc`,
`date_format` and `timestampdiff`, which convert TIMESTAMP_NTZ values through that zone and so
shift timestamps that fall into one of its daylight-saving gaps.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    dayofmonth,
    lit,
    month,
    substring,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    year,
)

from pricetrail.functions.columns import ColumnOrName, as_column
from pricetrail.functions.numbers import floor_divide, divide_toward_zero

# Crawl runs are identified by date and hour in the shop's local time.
SHOP_UTC_OFFSET_HOURS = 7

MONTHS_PER_UNIT = {"year": 12, "quarter": 3, "month": 1}
MICROSECONDS_PER_UNIT = {
    "week": 604_800_000_000,
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
UNITS = (*MONTHS_PER_UNIT, *MICROSECONDS_PER_UNIT)

_EPOCH = datetime(1970, 1, 1)


def validate_unit(unit: str) -> None:
    """Raise ValueError if `unit` is not a supported time unit."""
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; use one of {', '.join(UNITS)}")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def to_wall_clock_time(value: ColumnOrName) -> Column:
    """Cast to TIMESTAMP_NTZ. A UTC offset in an ISO string is dropped, not applied."""
    return as_column(value).cast("timestamp_ntz")


def parse_utc_timestamp(iso_text: ColumnOrName) -> Column:
    """Parse an ISO string with an offset into a TIMESTAMP_NTZ in UTC."""
    return add(
        "microsecond",
        unix_micros(as_column(iso_text).cast("timestamp")),
        timestamp_ntz_literal(_EPOCH),
    )


def utc_to_shop_time(utc_timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the shop's local time."""
    return add("hour", SHOP_UTC_OFFSET_HOURS, utc_timestamp)


def at_hour(day: ColumnOrName, hour: ColumnOrName | int) -> Column:
    """Combine a date and an hour into a TIMESTAMP_NTZ."""
    return add(
        "hour", hour if isinstance(hour, int) else as_column(hour).cast("int"), day
    )


def epoch_microseconds(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    seconds = (to_wall_clock_time(timestamp) - timestamp_ntz_literal(_EPOCH)).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def add(unit: str, count: Column | int, timestamp: ColumnOrName) -> Column:
    """Add `count` units to a timestamp, clamping to month end if the resulting day is invalid."""
    validate_unit(unit)
    return timestamp_add(unit, lit(count), to_wall_clock_time(timestamp))


def first_day(unit: str, day: ColumnOrName) -> Column:
    """Return the first date of the week (Monday), month, quarter or year containing `day`."""
    day = as_column(day).cast("date")
    if unit == "day":
        return day
    if unit != "week" and unit not in MONTHS_PER_UNIT:
        raise ValueError(f"{unit!r} is not a period of whole days")
    return trunc(day, unit)


def last_day(unit: str, day: ColumnOrName) -> Column:
    """Return the last date of the week, month, quarter or year containing `day`."""
    return date_sub(add(unit, 1, first_day(unit, day)).cast("date"), 1)


def truncate(unit: str, timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of `unit`, returning a TIMESTAMP_NTZ."""
    validate_unit(unit)
    if unit in ("week", "day", *MONTHS_PER_UNIT):
        return to_wall_clock_time(first_day(unit, timestamp))
    return add(
        unit,
        _period_ordinal(unit, to_wall_clock_time(timestamp)),
        timestamp_ntz_literal(_EPOCH),
    )


def count_boundaries_between(
    unit: str, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Count the `unit` boundaries between two timestamps; negative if `end` precedes `start`.

    January 31 to February 1 is one month. Weeks start on Sunday. To match warehouse semantics, a
    negative interval that starts and ends on the same weekday counts one extra week backwards.
    """
    validate_unit(unit)
    start = to_wall_clock_time(start)
    end = to_wall_clock_time(end)
    boundary_count = _period_ordinal(unit, end) - _period_ordinal(unit, start)
    if unit != "week":
        return boundary_count
    same_weekday = weekday(start.cast("date")) == weekday(end.cast("date"))
    return boundary_count - ((end < start) & same_weekday).cast("int")


def _period_ordinal(unit: str, timestamp: Column) -> Column:
    """Return the ordinal of the period containing `timestamp`. Weeks start on Sunday."""
    day = timestamp.cast("date")
    if unit in MONTHS_PER_UNIT:
        return divide_toward_zero(
            year(day) * 12 + month(day) - 1, MONTHS_PER_UNIT[unit]
        )
    if unit == "week":
        return floor_divide(datediff(day, lit(date(1970, 1, 4))), 7)
    if unit == "day":
        return unix_date(day).cast("bigint")
    return floor_divide(epoch_microseconds(timestamp), MICROSECONDS_PER_UNIT[unit])


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def format_month(day: ColumnOrName) -> Column:
    """Format a date or ISO date string as YYYY-MM."""
    return substring(as_column(day).cast("string"), 1, 7)


def parse_day_range(text: str) -> list[date]:
    """Parse 'start' or 'start,end' into a list of dates, including both endpoints."""
    bounds = [date.fromisoformat(part.strip()) for part in text.split(",")]
    if len(bounds) > 2:
        raise ValueError(f"a range of days is 'start' or 'start,end', not {text!r}")
    start, end = bounds[0], bounds[-1]
    if end < start:
        raise ValueError(f"the range {text!r} ends before it starts")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]

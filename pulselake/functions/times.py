"""UTC date and time arithmetic.

All calculations use epoch microseconds, which is cheaper than the calendar functions and
independent of the session time zone. Columns are passed by name or as SQL expressions.
"""

from collections.abc import Collection, Mapping
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    duration = as_utc(value) - EPOCH if isinstance(value, datetime) else value
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return F.expr(f"timestamp_micros({to_micros(dt)})")


def floor_time(ts: str, step: timedelta) -> Column:
    """Round `ts` down to a multiple of `step`, aligned to UTC midnight."""
    return F.expr(f"timestamp_micros({_floored_micros(ts, step)})")


def explode_periods(ts: str, grains: Mapping[str, timedelta | None]) -> Column:
    """Generate a (`grain`, `period_start`) row per grain. None means all time, with a null start."""
    starts = (
        f"'{grain}', "
        + (f"timestamp_micros({_floored_micros(ts, step)})" if step else "NULL")
        for grain, step in grains.items()
    )
    return F.expr(f"stack({len(grains)}, {', '.join(starts)}) AS (grain, period_start)")


def period_number(ts: str, step: timedelta) -> Column:
    """Return the epoch-based index of the `step` period containing `ts`; negative before 1970."""
    return F.expr(f"({_floored_micros(ts, step)}) div {to_micros(step)}")


def period_start(period_index: str, step: timedelta) -> Column:
    """Return the start timestamp of the period with the given `period_number`."""
    return F.expr(f"timestamp_micros(({period_index}) * {to_micros(step)}L)")


def position_in_cycle(ts: str, step: timedelta, cycle: timedelta) -> Column:
    """Return the zero-based position of `ts` in a repeating cycle, such as the hour of the day."""
    return F.expr(f"pmod(unix_micros({ts}), {to_micros(cycle)}) div {to_micros(step)}")


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(({_floored_micros(ts, DAY)}) div {to_micros(DAY)}))"
    )


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Check whether a date or date string is in `dates`. Unlike `isin`, this works before 1583."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"date({date_col}) IN ({literals})" if dates else "false")


def micros_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in whole microseconds."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def _floored_micros(ts: str, step: timedelta) -> str:
    return f"unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(step)})"

"""Calendar bucketing and age calculations for timezone-naive UTC timestamps.

``date_trunc`` and ``timestampdiff`` convert their arguments using the session time zone and
give incorrect results in daylight-saving gaps. These expressions do not depend on that setting.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.functions.numbers import rounded_fraction

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` (default: now) to naive UTC. Naive input is assumed to be UTC."""
    moment = moment or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime | None = None) -> Column:
    """Return ``moment`` (default: now) as a ``timestamp_ntz`` literal."""
    return F.lit(utc(moment).isoformat()).cast("timestamp_ntz")


def day_of(moment: Column | str) -> Column:
    """Return the calendar date of ``moment``."""
    return F.to_date(moment)


def week_of(moment: Column | str) -> Column:
    """Truncate ``moment`` to the start of its week (Monday 00:00)."""
    return F.trunc(day_of(moment), "week").cast("timestamp_ntz")


def month_of(moment: Column | str) -> Column:
    """Truncate ``moment`` to the first day of its month."""
    return F.trunc(day_of(moment), "month")


def hour_of(moment: Column | str) -> Column:
    """Truncate ``moment`` to the start of its hour."""
    return day_of(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def epoch_micros(moment: Column) -> Column:
    """Convert ``moment`` to microseconds since the Unix epoch."""
    day = day_of(moment)
    # Casting an interval to long gives whole seconds, so multiply by a million first.
    micros_since_midnight = ((moment - day.cast("timestamp_ntz")) * 1_000_000).cast(
        "long"
    )
    return F.unix_date(day) * MICROS_PER_DAY + micros_since_midnight


def from_epoch_micros(count: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp_literal(datetime(1970, 1, 1)) + micros_interval(count)


def micros_interval(count: Column) -> Column:
    """Return an interval of ``count`` microseconds."""
    return F.expr("INTERVAL 1 MICROSECOND") * count


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def age_days(created_at: Column, as_of: Column) -> Column:
    """Return the age in days to one decimal place; negative if created after ``as_of``."""
    return rounded_fraction(
        micros_between(created_at, as_of), F.lit(MICROS_PER_DAY), places=1
    )

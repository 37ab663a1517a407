"""Clock, calendar periods and time-zone conversion.

Jobs never read the wall clock: each takes an explicit ``as_of`` (a zoneless
UTC datetime).  Period bounds are computed once from ``as_of`` as literals, so
filters reach the parquet scan as plain range predicates.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo, available_timezones

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default run time and home zone of the marketplace's reporting calendar.
DEFAULT_AS_OF = dt.datetime(2026, 6, 10, 17, 0, 0)
HOME_TZ = "America/Chicago"

# The five US zones that local-time reporting supports.
US_REPORTING_ZONES = (
    "America/Chicago",
    "America/Los_Angeles",
    "America/New_York",
    "America/Phoenix",
    "America/Denver",
)


def wall_time(as_of_utc: dt.datetime, tz: str) -> dt.datetime:
    """``as_of_utc`` as the zoneless wall time of zone ``tz``."""
    aware = as_of_utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz))
    return aware.replace(tzinfo=None)


def utc_of_wall(wall: dt.datetime, tz: str) -> dt.datetime:
    """The zoneless UTC instant of a wall time in zone ``tz``."""
    aware = wall.replace(tzinfo=ZoneInfo(tz)).astimezone(dt.timezone.utc)
    return aware.replace(tzinfo=None)


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def week_start(d: dt.date) -> dt.date:
    """Monday of the week holding ``d``."""
    return d - dt.timedelta(days=d.weekday())


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + (d.month - 1) + n, 12)
    return dt.date(y, m + 1, 1 if d.day == 1 else d.day)


def today(as_of: dt.datetime, tz: str = "UTC") -> dt.date:
    """Calendar date of ``as_of`` on the clock of ``tz``."""
    return (as_of if tz == "UTC" else wall_time(as_of, tz)).date()


def week_bounds(as_of: dt.datetime, lo: int, hi: int, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """Half-open range of whole weeks ``[lo, hi)`` counted from this week's Monday."""
    monday = week_start(today(as_of, tz))
    return (
        midnight(monday + dt.timedelta(weeks=lo)),
        midnight(monday + dt.timedelta(weeks=hi)),
    )


def day_bounds(as_of: dt.datetime, lo: int, hi: int, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """Half-open range of whole days ``[lo, hi)`` counted from today's midnight."""
    d = today(as_of, tz)
    return midnight(d + dt.timedelta(days=lo)), midnight(d + dt.timedelta(days=hi))


def month_bounds(as_of: dt.datetime, lo: int, hi: int, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """Half-open range of whole months ``[lo, hi)`` counted from this month's first day."""
    first = month_start(today(as_of, tz))
    return midnight(add_months(first, lo)), midnight(add_months(first, hi))


def ts(value: dt.datetime | dt.date) -> Column:
    """A zoneless timestamp (or date) literal.

    Built from text, so neither the session time zone nor the Python
    process's zone can shift it (a Python ``datetime`` literal would be read
    as local time and converted).
    """
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("date")


def in_range(c: Column, bounds: tuple) -> Column:
    """``lo <= c < hi``."""
    lo, hi = bounds
    return (c >= ts(lo)) & (c < ts(hi))


def utc_to_zone(c: Column, tz: Column | str) -> Column:
    """Zoneless UTC timestamp to the zoneless wall time of ``tz`` (a name or a column)."""
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), tz_col, c)


def zone_to_utc(c: Column, tz: Column | str) -> Column:
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(tz_col, F.lit("UTC"), c)


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours elapsed from ``start`` to ``end`` (rounded toward zero)."""
    return F.timestamp_diff("HOUR", start, end)


def monday_zero_weekday(c: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(c)


def known_zones(spark: SparkSession) -> DataFrame:
    """One row per time-zone name the zone database knows (a fixed reference list)."""
    names = sorted(available_timezones())
    return spark.createDataFrame([(n,) for n in names], "timezone STRING")


def cities_with_zone(cities: DataFrame) -> DataFrame:
    """Cities whose ``timezone`` is a known zone; others cannot place local times."""
    zones = F.broadcast(known_zones(cities.sparkSession))
    return cities.join(zones, "timezone", "left_semi")

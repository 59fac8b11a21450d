"""Window and calendar arithmetic on epoch seconds, independent of the session's time zone."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

MINUTE = 60
HOUR = 3600
DAY = 86400

# The shop's business day runs from midnight to midnight at this offset from UTC.
SHOP_ZONE = "+08:00"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(epoch_s: Column | str, step: int) -> Column:
    """Round `epoch_s` down to a multiple of `step`, including for times before 1970."""
    return _to_column(epoch_s) - F.pmod(epoch_s, F.lit(step))


def floor_div(epoch_s: Column | str, step: int) -> Column:
    """Floor-divide `epoch_s` by `step` using exact integer arithmetic."""
    return F.call_function("div", floor_to(epoch_s, step), F.lit(step))


def window_end(epoch_s: Column | str, size_s: int) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing `epoch_s`."""
    if size_s < 1:
        raise ValueError(f"a window lasts at least one second, got {size_s}")
    return (floor_to(epoch_s, size_s) + size_s).alias("window_end")


def zone_offset_s(zone: str) -> int:
    """Parse an offset such as '+08:00' into seconds east of UTC."""
    match = re.fullmatch(r"([+-])([01][0-9]):([0-5][0-9])", zone)
    if not match:
        raise ValueError(f"a day zone is written like '+08:00', got {zone!r}")
    sign, hours, minutes = match.groups()
    offset = int(hours) * HOUR + int(minutes) * MINUTE
    return -offset if sign == "-" else offset


def local_day(epoch_s: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Return the calendar date of `epoch_s` in `zone`."""
    days = floor_div(_to_column(epoch_s) + zone_offset_s(zone), DAY)
    return F.date_from_unix_date(days.cast("int")).alias("day")


def day_start(epoch_s: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Truncate `epoch_s` to midnight in `zone`, returning epoch seconds."""
    offset = zone_offset_s(zone)
    return floor_to(_to_column(epoch_s) + offset, DAY) - offset


def utc_text(epoch_s: Column | str) -> Column:
    """Format `epoch_s` as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    time_of_day = F.make_dt_interval(secs=F.pmod(epoch_s, F.lit(DAY)))
    return (local_day(epoch_s, "+00:00").cast("timestamp_ntz") + time_of_day).cast(
        "string"
    )


def epoch_seconds(df: DataFrame, column: str) -> Column:
    """Convert an integer or timestamp column to whole epoch seconds. `timestamp_ntz` is read as UTC."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, IntegralType):
        return F.col(column).cast("long")
    if isinstance(data_type, TimestampType):
        return F.unix_seconds(column)
    if isinstance(data_type, TimestampNTZType):
        days = F.unix_date(F.col(column).cast("date")).cast("long")
        return (
            days * DAY
            + F.hour(column) * HOUR
            + F.minute(column) * MINUTE
            + F.second(column)
        )
    raise TypeError(f"column {column} holds {data_type.simpleString()}, not a time")

"""Time columns: epoch seconds to text and calendar dates to epoch seconds.

Both take an explicit zone, so results never depend on the session's zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of archive times: two-digit year, then the clock, e.g. "21-02-28, 00:04:00".
ARCHIVE_TIME_LAYOUT = "yy-MM-dd, HH:mm:ss"


def epoch_seconds(col: Column) -> Column:
    """Whole epoch seconds from a double or long epoch (JSON often carries ``1.6e9``)."""
    return col.cast("double").cast("long")


def local_wall_time(epoch: Column, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` as a TIMESTAMP_NTZ, independent of the session zone."""
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=epoch.cast("long")
    )
    if tz.upper() == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def format_epoch(epoch: Column, tz: str = "UTC") -> Column:
    """Epoch seconds as ``yy-MM-dd, HH:mm:ss`` in ``tz``; NULL stays NULL."""
    # CAST(ntz AS STRING) is "yyyy-MM-dd HH:mm:ss"; drop the century, put ", " between.
    text = local_wall_time(epoch, tz).cast("string")
    return F.regexp_replace(F.substring(text, 3, 17), " ", ", ")


def utc_day(epoch: Column) -> Column:
    """UTC calendar date of an epoch, as a DATE."""
    return F.to_date(local_wall_time(epoch, "UTC"))


def midnight_epoch(day: Column, tz: str = "UTC") -> Column:
    """Epoch seconds of midnight at the start of ``day`` (a DATE) in ``tz``."""
    return F.unix_seconds(
        F.make_timestamp(
            F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit(tz)
        )
    )

"""Local-time rendering of epoch seconds without the session time zone.

Log times are epoch seconds and the business day is a fixed UTC offset
(UTC+8, no daylight saving).  Going through ``TIMESTAMP`` would make the
result depend on ``spark.sql.session.timeZone`` and ``date_format`` writes
years above 9999 with a plus sign.  Instead the local day number and the
second of the day are computed with integer arithmetic and the day is
turned into a zone-free ``DATE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_SECONDS = 8 * 3600
_SECONDS_PER_DAY = 86400
# Largest magnitude rendered (about year 285,000); beyond it, and near the
# ends of the 64-bit range where arithmetic would overflow, results are null.
MAX_EPOCH_SECONDS = 9_000_000_000_000


def in_epoch_range(epoch_seconds: Column) -> Column:
    return epoch_seconds.cast("bigint").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def _local_seconds(epoch_seconds: Column, offset_seconds: int) -> Column:
    s = epoch_seconds.cast("bigint")
    return F.when(in_epoch_range(s), s + F.lit(offset_seconds))


def local_day_number(epoch_seconds: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local days since 1970-01-01, for any 64-bit epoch-seconds value."""
    s = epoch_seconds.cast("bigint")
    second = F.pmod(s, F.lit(_SECONDS_PER_DAY))
    day = F.floor(s / _SECONDS_PER_DAY)
    return day + F.floor((second + F.lit(offset_seconds)) / _SECONDS_PER_DAY)


def local_date(epoch_seconds: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """The local calendar date of an epoch-seconds value, as ``DATE``."""
    days = F.floor(_local_seconds(epoch_seconds, offset_seconds) / _SECONDS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def local_hour(epoch_seconds: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """The local hour of day (0..23) of an epoch-seconds value."""
    second = F.pmod(epoch_seconds.cast("bigint"), F.lit(_SECONDS_PER_DAY)) + F.lit(offset_seconds)
    return (F.pmod(second, F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def local_datetime_string(epoch_seconds: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in local time; years past 9999 keep all digits."""
    d = local_date(epoch_seconds, offset_seconds)
    sod = F.pmod(_local_seconds(epoch_seconds, offset_seconds), F.lit(_SECONDS_PER_DAY))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.format_string("%04d", F.year(d)),
        F.lit("-"),
        two(F.month(d)),
        F.lit("-"),
        two(F.dayofmonth(d)),
        F.lit(" "),
        two((sod / 3600).cast("int")),
        F.lit(":"),
        two(((sod % 3600) / 60).cast("int")),
        F.lit(":"),
        two(sod % 60),
    )

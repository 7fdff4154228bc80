"""Time encodings of the data: epoch milliseconds, local wall-clock strings, day routes.

Every helper gives the same result whatever the session time zone is: local strings are
parsed with their explicit offset and rendered from a zone-free wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "+08:00"  # local strings in the data are written at UTC+8


def utc_instant(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` literal read as UTC."""
    return F.lit(f"{text}+00:00").cast("timestamp")


def millis_from(ts: Column) -> Column:
    """The first whole epoch millisecond at or after an instant: from there on, "at or before" holds."""
    return F.ceil(F.unix_micros(ts.cast("timestamp")) / F.lit(1000)).cast("long")


def local_compact_to_utc(text: Column, tz: str = LOCAL_TZ) -> Column:
    """``yyyyMMddHHmmss`` local wall-clock text to an instant; null unless 14 digits of a real time."""
    offset = tz.replace(":", "")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit("yyyyMMddHHmmssZ"))
    return F.when(text.rlike(r"^[0-9]{14}$"), parsed)


def local_wall_clock(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """The wall-clock time of an instant at ``tz``, as a zone-free timestamp."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))


def local_display(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """An instant shown as local ``yyyy-MM-dd HH:mm:ss`` text.

    Built from the fields of the zone-free wall clock: formatting functions would read a
    zone-free value in the session zone again, where it may not exist (a skipped hour).
    """
    w = local_wall_clock(ts, tz)
    return F.when(w.isNotNull(), F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(w), F.month(w),
                                                 F.dayofmonth(w), F.hour(w), F.minute(w), F.second(w)))


def local_hour_slot(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Two-digit local hour of day, ``00`` to ``23``."""
    return F.lpad(F.hour(local_wall_clock(ts, tz)).cast("string"), 2, "0")


def epoch_floor(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    return F.floor(ms / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def day_route(kpidate: Column, prefix: str) -> Column:
    """``prefix_yyyy.MM.dd`` for an 8-character real ``yyyyMMdd`` date, else ``prefix_unknown``."""
    parsed = F.try_to_date(kpidate, "yyyyMMdd")
    ok = kpidate.rlike(r"^[0-9]{8}$") & parsed.isNotNull()
    return F.when(ok, F.concat(F.lit(prefix + "_"), F.date_format(parsed, "yyyy.MM.dd"))) \
            .otherwise(F.lit(prefix + "_unknown"))

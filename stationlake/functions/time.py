"""Time handling.

All instants are held as ``TIMESTAMP_NTZ`` values that carry UTC wall-clock
time, so no result depends on the session time zone. Local calendar columns are
derived with an explicit zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMSTERDAM = "Europe/Amsterdam"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _name(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nanos_to_timestamp(nanos: str | Column) -> Column:
    """Epoch nanoseconds (long) to a UTC ``TIMESTAMP_NTZ``, truncated to microseconds."""
    whole_micros = (_name(nanos).cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.timestamp_add("MICROSECOND", whole_micros, F.expr(EPOCH_NTZ))


def obs_time(datetime_col: str = "datetime", nanos_col: str = "time") -> Column:
    """Observation time: the snapshot ``datetime``, else the epoch-nanosecond ``time``."""
    return F.coalesce(F.col(datetime_col), nanos_to_timestamp(nanos_col))


def local_time(ts: str | Column, zone: str = AMSTERDAM) -> Column:
    """UTC ``TIMESTAMP_NTZ`` to the wall-clock time of ``zone`` (still NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _name(ts))


def local_date(ts: str | Column, zone: str = AMSTERDAM) -> Column:
    """Calendar date of a UTC ``TIMESTAMP_NTZ`` in ``zone``."""
    return local_time(ts, zone).cast("date")


def local_hour(ts: str | Column, zone: str = AMSTERDAM) -> Column:
    """Hour (0-23) of a UTC ``TIMESTAMP_NTZ`` in ``zone``."""
    return F.hour(local_time(ts, zone))


def local_minute(ts: str | Column, zone: str = AMSTERDAM) -> Column:
    """Minute of a UTC ``TIMESTAMP_NTZ`` in ``zone``."""
    return F.minute(local_time(ts, zone))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (long), independent of session zone."""
    return F.timestamp_diff("MICROSECOND", _name(start), _name(end))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of an NTZ timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _name(ts))

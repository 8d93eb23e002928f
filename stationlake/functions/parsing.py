"""Strict parsing of raw trip text into typed columns.

Each parser returns a pair ``(value, ok)``: ``value`` is the typed column and
``ok`` is true when the text is null or fits the type. A row is accepted only
when every field is ``ok``; otherwise it is quarantined with its first failing
field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A-?[0-9]+(\.0+)?\z"
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Inclusive value ranges of the integer types that text is parsed into.
INTEGER_RANGES = {
    "tinyint": (-128, 127),
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
}


def parse_integer(col: str | Column, spark_type: str) -> tuple[Column, Column]:
    """Integer text such as ``2`` or ``2.0`` (only zeros after the point) into ``spark_type``.

    The text is read as a double and range-checked before the narrowing cast;
    doubles hold every integer of these types exactly, and the check avoids the
    slow failure path of a string-to-integer cast on text like ``2.0``.
    """
    c = _c(col)
    lo, hi = INTEGER_RANGES[spark_type]
    number = c.try_cast("double")
    value = F.when(c.rlike(INTEGER_TEXT) & number.between(lo, hi), number.cast(spark_type))
    ok = c.isNull() | value.isNotNull()
    return value, ok


def parse_decimal(col: str | Column) -> tuple[Column, Column]:
    """Plain decimal text (optional minus, digits, optional point and digits) into double."""
    c = _c(col)
    value = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    ok = c.isNull() | value.isNotNull()
    return value, ok


def parse_timestamp(col: str | Column) -> tuple[Column, Column]:
    """``yyyy-MM-dd HH:mm:ss`` naming a real time into a zone-less timestamp."""
    c = _c(col)
    value = F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))
    ok = c.isNull() | value.isNotNull()
    return value, ok


def parse_choice(col: str | Column, allowed: tuple[str, ...]) -> tuple[Column, Column]:
    """Text that must be one of ``allowed`` exactly."""
    c = _c(col)
    ok = c.isNull() | c.isin(*allowed)
    return F.when(ok, c), ok

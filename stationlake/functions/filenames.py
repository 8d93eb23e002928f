"""Feed file names: ``..._<yyyyMMddHHmm>.nc``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_time_token(filename: str | Column) -> Column:
    """The text after the last underscore, up to the next point."""
    c = F.col(filename) if isinstance(filename, str) else filename
    return F.substring_index(F.substring_index(c, "_", -1), ".", 1)


def parse_file_time(token: str | Column) -> Column:
    """A twelve-digit ``yyyyMMddHHmm`` token as a UTC ``TIMESTAMP_NTZ``; null unless it names a real minute."""
    t = F.col(token) if isinstance(token, str) else token
    text = F.concat(
        t.substr(1, 4), F.lit("-"), t.substr(5, 2), F.lit("-"), t.substr(7, 2), F.lit(" "),
        t.substr(9, 2), F.lit(":"), t.substr(11, 2), F.lit(":00"),
    )
    return F.when(t.rlike(r"\A[0-9]{12}\z"), text.try_cast("timestamp_ntz"))


def lake_key(ts: str | Column) -> Column:
    """``yyyy/MM/dd/HH/mm`` of a timestamp, every part zero-padded; null for null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    parts = [F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c)]
    widths = [4, 2, 2, 2, 2]
    padded = [F.lpad(p.cast("string"), w, "0") for p, w in zip(parts, widths)]
    return F.when(c.isNotNull(), F.concat_ws("/", *padded))

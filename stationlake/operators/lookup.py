"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(fact: DataFrame, lookup: DataFrame, on: Column | list, how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``fact`` to ``lookup``; the lookup is broadcast only if it has at most ``max_rows`` rows.

    A larger lookup is left to the planner (shuffle join with adaptive skew
    handling), so a growing dimension never overwhelms executor memory.
    """
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return fact.join(side, on, how)

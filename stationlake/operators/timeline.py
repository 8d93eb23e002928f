"""Per-key time operators that never gather a whole key into one task.

A window ``PARTITION BY station ORDER BY time`` puts every row of a station in a
single task, so one busy station would hold up the job. These helpers cut each
key's timeline into UTC-day buckets instead:

* :func:`with_lookback_copies` copies the rows that a trailing window needs
  from the previous day into the next bucket as context rows, so a window
  ``PARTITION BY key, bucket`` sees everything within the lookback;
* :func:`network_grid` pairs every key with the network's timestamps inside
  the key's own span, joining span-days to timestamps on the day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.time import epoch_micros, micros_between

DAY_MICROS = 86_400_000_000
BUCKET = "_bucket"
CONTEXT = "_context"
ORDER_KEY = "_order_micros"


def with_lookback_copies(df: DataFrame, time_col: str, lookback_micros: int) -> DataFrame:
    """Assign rows to UTC-day buckets, adding context copies for the next day's lookback.

    Each row keeps its own bucket (``_context`` false); a row within
    ``lookback_micros`` of the next midnight is also emitted into the next bucket
    with ``_context`` true. ``_order_micros`` is the epoch-microsecond order key
    for range frames.
    """
    if not 0 <= lookback_micros < DAY_MICROS:
        raise ValueError("lookback must be shorter than one day")
    t = F.col(time_col)
    day = t.cast("date")
    next_day = F.date_add(day, 1)
    near_end = micros_between(t, next_day.cast("timestamp_ntz")) <= F.lit(lookback_micros)
    own = F.struct(day.alias("b"), F.lit(False).alias("c"))
    copy = F.struct(next_day.alias("b"), F.lit(True).alias("c"))
    placements = F.when(near_end, F.array(own, copy)).otherwise(F.array(own))
    return (
        df.withColumn("_placement", F.explode(placements))
        .withColumn(BUCKET, F.col("_placement.b"))
        .withColumn(CONTEXT, F.col("_placement.c"))
        .withColumn(ORDER_KEY, epoch_micros(t))
        .drop("_placement")
    )


def network_grid(times: DataFrame, key_cols: Sequence[str], time_col: str) -> DataFrame:
    """Every (key, network time) with the time inside the key's first..last time.

    ``times`` holds ``key_cols`` and ``time_col`` (nulls ignored). Network times
    are the distinct ``time_col`` values over all keys.
    """
    t = F.col(time_col)
    present = times.where(t.isNotNull())
    network = present.select(t.alias("_net_time")).distinct().withColumn("_day", F.col("_net_time").cast("date"))
    spans = present.groupBy(*key_cols).agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    span_days = spans.withColumn(
        "_day", F.explode(F.sequence(F.col("_first").cast("date"), F.col("_last").cast("date")))
    )
    return (
        span_days.join(network, "_day")
        .where(F.col("_net_time").between(F.col("_first"), F.col("_last")))
        .select(*key_cols, F.col("_net_time").alias(time_col))
    )


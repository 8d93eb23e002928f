"""The feed's values as they were known at any past time.

A feed file can be delivered again with other values. Reports made in between used the earlier ones, so
every value is kept with the span of time in which it was current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators.grid import grid_cells, malformed
from stationlake.operators.lookup import lookup_join
from stationlake.sources import tables
from stationlake.sources.schemas import MEASURES

CELL = ["filename", "station", "time"]


def value_versions(grids: DataFrame) -> DataFrame:
    """One row per file, station, time, measure and span in which well-formed deliveries held one value.

    ``known_from`` is when the value arrived, ``known_to`` when a delivery changed or dropped it (null
    while it stands). Most files are delivered once; only values of the others are compared.
    """
    sound = grids.where(~malformed(grids))
    in_turn = Window.partitionBy("filename").orderBy("created")
    deliveries = sound.select("filename", "created").distinct().select(
        "*", F.row_number().over(in_turn).alias("turn"), F.lead("created").over(in_turn).alias("replaced"))
    quoted = [f"`{m}`" for m in MEASURES]
    cells = grid_cells(sound, station_columns=()).where("station IS NOT NULL AND time IS NOT NULL").groupBy(
        *CELL, "created").agg(*[F.max(q).alias(m) for q, m in zip(quoted, MEASURES)])
    entries = ", ".join(f"named_struct('column_name', '{m}', 'value', {q})" for q, m in zip(quoted, MEASURES))
    dated = lookup_join(cells, deliveries, ["filename", "created"], "inner")
    values = dated.selectExpr(*CELL, "created", "turn", "replaced", f"inline(array({entries}))").where("value IS NOT NULL")
    once = (F.col("turn") == 1) & F.col("replaced").isNull()
    single = values.where(once).select(*CELL, "column_name", "value", F.col("created").alias("known_from"),
                                       F.col("replaced").alias("known_to"))
    history = Window.partitionBy(*CELL, "column_name").orderBy("turn")
    goes_on = (F.lag("turn").over(history) == F.col("turn") - 1) & (F.lag("value").over(history) == F.col("value"))
    spans = values.where(~once).withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn(
        "span", F.sum("begins").over(history))
    changed = spans.groupBy(*CELL, "column_name", "span").agg(
        F.min("value").alias("value"), F.min("created").alias("known_from"), F.max_by("replaced", "turn").alias("known_to"))
    return single.unionByName(changed.drop("span"))


def known_at(versions: DataFrame, moment) -> DataFrame:
    """The values that were current at ``moment``, out of :func:`value_versions`."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def weather_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the feed's values with the span in which it was current."""
    return value_versions(tables.snapshot_grids(spark, data_dir))

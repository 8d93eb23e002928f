"""Loads of the weather warehouse and upkeep of the weather lake.

* :func:`scheduled_hour_load` -- the hour of a scheduled run replaces the warehouse table, and
  both weather views are published over it.
* :func:`weather_month_append` -- a month is profiled and appended to what that load left.
* :func:`lake_correction_merge` -- the feed's latest deliveries replace what the lake holds for the
  same station and time.
* :func:`lake_compaction` -- one file per snapshot becomes a few files per day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from stationlake.functions.time import AMSTERDAM, local_date, local_hour, local_minute, obs_time
from stationlake.operators.lookup import lookup_join
from stationlake.plans import feed, warehouse
from stationlake.plans.pipelines import profile_month
from stationlake.session import run_scoped_path
from stationlake.sinks import writers
from stationlake.sources import tables
from stationlake.sources.lake import LAKE_PARTITIONS, read_lake
from stationlake.sources.schemas import MEASURES, OBSERVATION_SCHEMA

REPORTED = ["station", "wsi", "stationname", "lat", "lon", "height", "D1H", "Q24H", "R1H", "ta", "td", "rh", "dd",
            "ff", "fx", "vv", "time", "datetime"]
CALENDAR = ["date", "hour", "minute"]
FILE_ROWS = 1_000_000

log = logging.getLogger(__name__)


def reported(rows: DataFrame, *more: str) -> DataFrame:
    """The main columns of ``rows``, ``more``, and how many measures are neither null nor NaN."""
    values = ", ".join(f"`{m}`" for m in MEASURES)
    present = F.expr(f"size(filter(array({values}), x -> x IS NOT NULL AND NOT isnan(x)))")
    return rows.select(*REPORTED, *more, present.alias("measures_present"))


def with_calendar(observations: DataFrame, zone: str = AMSTERDAM) -> DataFrame:
    """Observation rows plus local ``date``, ``hour`` and ``minute`` (null without any time)."""
    t = obs_time()
    return observations.withColumns(
        {"date": local_date(t, zone), "hour": local_hour(t, zone), "minute": local_minute(t, zone)})


def observed_within(observations: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows observed from ``start`` on and before ``end`` (UTC)."""
    lo, hi = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (start, end))
    # The first condition reaches the scan, which then skips what lies outside.
    near = F.col("datetime").between(lo, hi) | F.col("datetime").isNull()
    return observations.where(near & (obs_time() >= lo) & (obs_time() < hi))


# --- warehouse loads -----------------------------------------------------------------------


def load_hour(observations: DataFrame, run_time: dt.datetime, table: str) -> str:
    """Replace ``table`` with the rows of the UTC hour that contains ``run_time``."""
    start = run_time.replace(minute=0, second=0, microsecond=0)
    return writers.replace_table(with_calendar(observed_within(observations, start, start + dt.timedelta(hours=1))), table)


def scheduled_hour_load(spark: SparkSession, data_dir: str, run_time: dt.datetime = dt.datetime(2024, 4, 1, 22),
                        table: str = "staging.weather_hour") -> DataFrame:
    """Load the hour of a scheduled run and publish the rain and sunlight views beside the table."""
    load_hour(tables.observations(spark, data_dir), run_time, table)
    database = table.rpartition(".")[0] or "default"
    warehouse.publish_rainy_view(spark, table, f"{database}.rainy_observations_by_station", temporary=False)
    warehouse.publish_sunlight_view(spark, table, f"{database}.max_daily_sunlight", temporary=False)
    return reported(spark.table(table), *CALENDAR)


def weather_month_append(spark: SparkSession, data_dir: str, month: str = "2024-04",
                         run_time: dt.datetime = dt.datetime(2024, 4, 1, 22),
                         table: str = "staging.weather_hour_and_month") -> DataFrame:
    """Profile one UTC month and append it to a table that holds the hour of a scheduled run.

    The profile (row count, columns, first rows) is logged; the stations with and without metadata
    are kept as the table ``<table>_stations``. Rows of the hour already loaded are there twice.
    """
    observations = tables.observations(spark, data_dir)
    load_hour(observations, run_time, table)
    start = dt.datetime.strptime(month, "%Y-%m")
    rows = observed_within(observations, start, (start + dt.timedelta(days=31)).replace(day=1))
    profile = profile_month(rows)
    log.info("%s: %d rows; columns %s; first rows %s", month, profile.row_count, rows.dtypes, profile.preview)
    writers.replace_table(profile.station_flags, f"{table}_stations")
    writers.append_table(with_calendar(rows), table)
    return reported(spark.table(table), *CALENDAR)


# --- lake upkeep -----------------------------------------------------------------------------


def merge_corrections(lake: str, landed: DataFrame) -> None:
    """Put ``landed`` rows into the lake in place of its rows of the same station and time.

    Only the snapshots that ``landed`` holds are rewritten. ``landed`` is read several times and
    should be a stored table.
    """
    spark = landed.sparkSession
    keyed = feed.with_lake_partitions(landed)
    days = [r[0] for r in keyed.select(F.make_date("p_year", "p_month", "p_day")).distinct().collect()]
    day = F.make_date("p_year", "p_month", "p_day")
    held = read_lake(spark, lake).where(day.isin([d for d in days if d]) | (day.isNull() if None in days else F.lit(False)))
    touched = keyed.select(*[F.col(p).alias(f"_{p}") for p in LAKE_PARTITIONS]).distinct()
    same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in LAKE_PARTITIONS]
    corrected = landed.select(F.col("station").alias("_station"), obs_time().alias("_time")).distinct()
    kept = (held.join(touched, same, "left_semi").withColumn("_obs_time", obs_time())
            .join(corrected, (F.col("station") == F.col("_station")) & (F.col("_obs_time") == F.col("_time")), "left_anti"))
    columns = OBSERVATION_SCHEMA.fieldNames()
    feed.land(kept.select(*columns).unionByName(landed.select(*columns)), lake)


def lake_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """File the observations in a lake, merge the feed's latest deliveries into it and read it back."""
    lake, landed = run_scoped_path(spark, "corrected-lake"), run_scoped_path(spark, "landed-rows")
    feed.land(tables.observations(spark, data_dir), lake)
    feed.weather_feed_landing(spark, data_dir).write.parquet(landed)
    merge_corrections(lake, spark.read.schema(OBSERVATION_SCHEMA).parquet(landed))
    return reported(read_lake(spark, lake))


def files_per_date(stored: DataFrame, files: str) -> DataFrame:
    """Rows and data files of each ``p_date``."""
    return stored.groupBy("p_date").agg(
        F.count("*").alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias(files))


def compact(small: DataFrame, target: str, file_rows: int = FILE_ROWS) -> None:
    """Write the rows of ``small`` (stored by ``p_date``) to ``target`` in fewer files per date.

    A date gets one file per ``file_rows`` rows, but always fewer than it had unless it had one.
    """
    dates = files_per_date(small, "files").select(
        F.col("p_date").alias("_date"),
        F.greatest(F.lit(1), F.least(F.col("files") - 1, F.ceil(F.col("rows") / file_rows))).alias("_files"))
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    dealt = lookup_join(small.withColumn("_place", place), dates, F.col("p_date").eqNullSafe(F.col("_date")), "inner")
    dealt = dealt.withColumn("_file", F.pmod("_place", "_files")).repartition("p_date", "_file")
    dealt.select(*OBSERVATION_SCHEMA.fieldNames(), "p_date").write.partitionBy("p_date").parquet(target)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """File the observations with one file per snapshot, compact them, and report files per UTC day.

    The small files are emptied out once the compacted ones are complete.
    """
    small, target, before = (run_scoped_path(spark, name) for name in ("small-files", "compacted", "files-before"))
    t = obs_time()
    rows = tables.observations(spark, data_dir).withColumns(
        {"p_date": t.cast("date"), "p_snapshot": F.date_format(t, "HHmmssSSSSSS")})
    rows.repartition("p_date", "p_snapshot").write.partitionBy("p_date", "p_snapshot").parquet(small)
    dated = StructType([*OBSERVATION_SCHEMA.fields, StructField("p_date", DateType())])
    stored = spark.read.schema(StructType([*dated.fields, StructField("p_snapshot", StringType())])).parquet(small)
    files_per_date(stored, "files_before").drop("rows").write.parquet(before)
    compact(stored, target)
    spark.createDataFrame([], OBSERVATION_SCHEMA).write.mode("overwrite").parquet(small)
    after = files_per_date(spark.read.schema(dated).parquet(target), "files_after")
    had = spark.read.parquet(before).withColumnRenamed("p_date", "date")
    return had.join(after, F.col("date").eqNullSafe(F.col("p_date"))).select("date", "rows", "files_before", "files_after")

"""End-to-end jobs composed from the sources, plans and sinks.

* :func:`weather_views_pipeline` -- lake slice -> warehouse table (replaced)
  -> the rain and sunlight views over it.
* :func:`weather_backfill_pipeline` -- a month of the lake -> a profile
  (row count, preview, station flags) -> warehouse rows for that month, replacing
  the local dates it covers.
* :func:`taxi_analysis_pipeline` -- one typed month into a database table,
  then the trip count of one day and the day of the longest trip.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.time import AMSTERDAM, epoch_micros
from stationlake.plans import feed, trips, warehouse, weather
from stationlake.session import run_scoped_path, shared_dir
from stationlake.sinks import writers
from stationlake.sources import lake as lake_source
from stationlake.sources import tables


@dataclass
class WeatherViews:
    table: str
    rain_view: str
    sunlight_view: str


def weather_views_pipeline(spark: SparkSession, lake: str, year: int | None = None, month: int | None = None,
                           day: int | None = None, hour: int | None = None, minute: int | None = None,
                           table: str = "staging.weather_data", zone: str = AMSTERDAM,
                           test_run: bool = False) -> WeatherViews:
    """Replace the warehouse table with one lake slice and (re)define both views over it."""
    rows = lake_source.read_lake(spark, lake, year, month, day, hour, minute)
    loaded = warehouse.warehouse_rows(rows.select(*tables.TABLE_SCHEMAS["observations"].fieldNames()), zone)
    writers.replace_table(loaded, table)
    rain = warehouse.publish_rainy_view(spark, table, view="categorical_data_view", test_run=test_run,
                                        temporary=False)
    sun = warehouse.publish_sunlight_view(spark, table, view="sun_per_hour_view", test_run=test_run,
                                          temporary=False)
    return WeatherViews(table, rain, sun)


@dataclass
class MonthProfile:
    row_count: int
    preview: list
    station_flags: DataFrame


def profile_month(rows: DataFrame, preview_rows: int = 5) -> MonthProfile:
    """Row count, a repeatable preview and the station flags of a month of observations."""
    ordered = rows.orderBy("station", "time")
    return MonthProfile(
        row_count=rows.count(),
        preview=ordered.limit(preview_rows).collect(),
        station_flags=weather.station_flags(rows),
    )


def weather_backfill_pipeline(spark: SparkSession, lake: str, year: int, month: int,
                              table: str = "staging.weather_data_history", zone: str = AMSTERDAM) -> DataFrame:
    """Load one UTC month of the lake into the warehouse.

    Every local date the month touches is rebuilt whole from the lake (a local
    date spans two UTC days, so its edges can lie in the neighbouring months)
    and only those date partitions are replaced; other dates keep their rows.
    """
    from stationlake.streaming.landing import rebuild_dates

    rows = lake_source.read_lake(spark, lake, year, month).select(*tables.TABLE_SCHEMAS["observations"].fieldNames())
    touched = warehouse.warehouse_rows(rows, zone).select("date").where(F.col("date").isNotNull()).distinct()
    rebuild_dates(spark, lake, [r["date"] for r in touched.collect()], table, zone)
    return spark.table(table)


def feed_lake_path(spark: SparkSession, data_dir: str) -> str:
    """Default lake folder of the feed landed from ``data_dir`` (under the shared folder)."""
    import hashlib

    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/stationlake/lake/weather/{digest}"


def lake_slice_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed in the lake, then read back the hour of the newest landed snapshot."""
    lake = feed_lake_path(spark, data_dir)
    feed.weather_feed_lake(spark, data_dir, lake)
    newest = spark.read.schema(lake_source.lake_schema()).parquet(lake).agg(
        F.max(F.struct(*lake_source.LAKE_PARTITIONS)).alias("k")
    ).first()["k"]
    if newest is None:
        return lake_source.read_lake(spark, lake).limit(0)
    return lake_source.read_lake(spark, lake, newest["p_year"], newest["p_month"], newest["p_day"], newest["p_hour"])


@dataclass
class TaxiAnswers:
    table: str
    trips_on_day: int
    longest_trip_day: object


def taxi_analysis_pipeline(spark: SparkSession, data_dir: str, day: str = "2019-09-18",
                           table: str = "trips.green_tripdata") -> TaxiAnswers:
    """Load one typed month (unfiltered) into a database table and answer the two questions on it."""
    loaded = trips.taxi_month_load(spark, data_dir, table=table)
    count = trips.count_on_day(loaded, day).first()["trips"]
    longest = trips.longest_trip(loaded).first()
    return TaxiAnswers(table, count, None if longest is None else longest["lpep_pickup_date"])


# --- jobs over the stored tables ------------------------------------------------------------

OBSERVATION_COLUMNS = tables.TABLE_SCHEMAS["observations"].fieldNames()
WAREHOUSE_COLUMNS = [*OBSERVATION_COLUMNS, "obs_time", "date", "hour", "minute"]


def observation_lake_path(spark: SparkSession, data_dir: str) -> str:
    """Default lake folder of the observation rows of ``data_dir`` (under the shared folder)."""
    import hashlib

    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/stationlake/lake/observations/{digest}"


def warehouse_overwrite(spark: SparkSession, data_dir: str, table: str = "staging.weather_data") -> DataFrame:
    """Replace the warehouse table with the observation rows and their local calendar columns; read it back."""
    writers.replace_table(warehouse.warehouse_rows(tables.observations(spark, data_dir)), table)
    return spark.table(table).select(*WAREHOUSE_COLUMNS)


def lake_month_scan(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 4) -> DataFrame:
    """File the observation rows in the partitioned lake, then read every snapshot of one UTC month."""
    lake = observation_lake_path(spark, data_dir)
    feed.land(tables.observations(spark, data_dir), lake)
    return lake_source.read_lake(spark, lake, year, month).select(*OBSERVATION_COLUMNS)


def nanos_parquet_scan(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 4) -> DataFrame:
    """One UTC month of a lake that holds snapshot times as epoch nanoseconds, converted back to timestamps.

    The lake is written from the observation rows; rows without any time have no place in a month.
    """
    lake = run_scoped_path(spark, "stationlake", "nanos-lake")
    filed = feed.with_lake_partitions(tables.observations(spark, data_dir)).where("p_year IS NOT NULL")
    nanos = filed.withColumn("datetime", epoch_micros("datetime") * 1000)
    writers.write_partitions(nanos.hint("rebalance", *lake_source.LAKE_PARTITIONS[:3]), lake, lake_source.LAKE_PARTITIONS[:3])
    return lake_source.read_nanos_lake(spark, lake, year, month).select(*OBSERVATION_COLUMNS)


def weather_views_job(spark: SparkSession, data_dir: str, table: str = "staging.weather_data_slice") -> DataFrame:
    """Land the feed, load the newest landed hour into the warehouse table and publish both views.

    Returns the sunlight view; the rain view is published beside it.
    """
    lake = feed_lake_path(spark, data_dir)
    feed.weather_feed_lake(spark, data_dir, lake)
    newest = spark.read.schema(lake_source.lake_schema()).parquet(lake).agg(
        F.max(F.struct(*lake_source.LAKE_PARTITIONS)).alias("k")
    ).first()["k"]
    if newest is None:
        return warehouse.daily_max_sunlight(tables.observations(spark, data_dir).limit(0))
    views = weather_views_pipeline(spark, lake, newest["p_year"], newest["p_month"], newest["p_day"],
                                   newest["p_hour"], table=table)
    return spark.table(views.sunlight_view)


def weather_backfill_job(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 4,
                         table: str = "staging.weather_data_history") -> DataFrame:
    """File the observation rows in the lake, then backfill one UTC month into the warehouse history table."""
    lake = observation_lake_path(spark, data_dir)
    feed.land(tables.observations(spark, data_dir), lake)
    return weather_backfill_pipeline(spark, lake, year, month, table).select(*WAREHOUSE_COLUMNS)


def taxi_analysis_job(spark: SparkSession, data_dir: str, day: str = "2019-09-18") -> DataFrame:
    """Load the typed month into its table and answer both questions as one row."""
    answers = taxi_analysis_pipeline(spark, data_dir, day)
    return spark.createDataFrame(
        [(answers.table, answers.trips_on_day, answers.longest_trip_day)],
        "table string, trips_on_day bigint, longest_trip_day date",
    )

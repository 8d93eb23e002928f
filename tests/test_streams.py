"""Streams: results after restarts and late files equal the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from stationlake.plans import trips, weather
from stationlake.sources import tables
from stationlake.streaming import trip_streams, weather_streams
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _split(df, folder: str, column, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet folders, by a hash of ``column``."""
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        df.where(F.pmod(F.xxhash64(column), F.lit(parts)) == i).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, landing):
    for p in paths:
        os.rename(p, os.path.join(landing, os.path.basename(p)))


def test_rain_and_sunlight_streams_survive_restart_and_late_files(spark):
    odd = f"{data_root()}/odd"
    obs = tables.observations(spark, odd)
    work = tempfile.mkdtemp(prefix="obs-stream-")
    staged = os.path.join(work, "staged")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Later parts hold rows of every date, so old dates receive late rows.
    parts = _split(obs, staged, F.col("station"), 3)
    _arrive(parts[:1], landing)
    source = landing + "/*"
    rain = weather_streams.rainy_counts_from_files(spark, source, f"{work}/ck-rain", f"{work}/rain")
    sun = weather_streams.daily_sunlight_from_files(spark, source, f"{work}/ck-sun", f"{work}/sun")
    assert rain.count() >= 0 and sun.count() >= 0
    _arrive(parts[1:], landing)
    rain = weather_streams.rainy_counts_from_files(spark, source, f"{work}/ck-rain", f"{work}/rain")
    sun = weather_streams.daily_sunlight_from_files(spark, source, f"{work}/ck-sun", f"{work}/sun")
    assert_same_rows(rain.collect(), weather.rainy_observations_by_station(spark, odd).collect())
    assert_same_rows(sun.collect(), weather.max_daily_sunlight(spark, odd).collect())
    # A restart with nothing new keeps the same result.
    again = weather_streams.rainy_counts_from_files(spark, source, f"{work}/ck-rain", f"{work}/rain")
    assert_same_rows(again.collect(), rain.collect())


def test_trip_stream_counts_rows_arriving_in_later_files(spark):
    odd = f"{data_root()}/odd"
    raw = tables.trip_records(spark, odd)
    work = tempfile.mkdtemp(prefix="trip-stream-")
    staged = os.path.join(work, "staged")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    parts = _split(raw, staged, F.col("lpep_pickup_datetime"), 4)
    source = landing + "/*"
    for part in parts:
        _arrive([part], landing)
        result = trip_streams.daily_counts_from_files(spark, source, f"{work}/ck", f"{work}/result")
    batch = trips.valid(spark, odd).groupBy(trips.pickup_date().alias("pickup_date")).count()
    assert_same_rows(result.collect(), batch.collect())

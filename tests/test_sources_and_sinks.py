"""Round trips through the lake, CSV files, file payloads, catalog tables, views and JDBC."""

import datetime as dt
import gzip
import io
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationlake.functions.time import obs_time
from stationlake.plans import feed, pipelines, weather
from stationlake.sinks import writers
from stationlake.sources import csv as csv_source
from stationlake.sources import files, lake, tables
from stationlake.sources.schemas import OBSERVATION_SCHEMA, SNAPSHOT_GRID_SCHEMA
from stationlake.streaming import landing
from tests.compare import assert_same_rows, plan_text
from tests.conftest import data_root


def obs(spark, rows):
    names = OBSERVATION_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], OBSERVATION_SCHEMA)


def test_landing_replaces_only_the_relanded_snapshot(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    def at(h, m):
        return dt.datetime(2024, 4, 5, h, m)
    feed.land(obs(spark, [{"station": "1", "datetime": at(8, 0), "ta": 1.0},
                          {"station": "1", "datetime": at(8, 10), "ta": 2.0}]), root)
    feed.land(obs(spark, [{"station": "1", "datetime": at(8, 0), "ta": 5.0}]), root)
    got = sorted((r["datetime"], r["ta"]) for r in lake.read_lake(spark, root).collect())
    assert got == [(at(8, 0), 5.0), (at(8, 10), 2.0)]
    one = lake.read_lake(spark, root, 2024, 4, 5, 8, 10)
    assert [r["ta"] for r in one.collect()] == [2.0]
    plan = plan_text(one)
    assert "PartitionFilters" in plan and "p_minute" in plan


def test_positional_lake_with_nanosecond_times(spark):
    # Made-up snapshots for the test.
    root = tempfile.mkdtemp(prefix="positional-")
    for day, hour in ((5, 8), (9, 21), (10, 3)):
        folder = os.path.join(root, lake.DATASET, lake.VERSION, "2024", "04", f"{day:02d}", f"{hour:02d}", "00")
        os.makedirs(folder)
        when = dt.datetime(2024, 4, day, hour, 0)
        table = pa.table({
            "station": pa.array(["06260"]),
            "ta": pa.array([float(day)]),
            "time": pa.array([int(when.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**9], pa.int64()),
            "datetime": pa.array([when], pa.timestamp("ns")),
        })
        pq.write_table(table, os.path.join(folder, "weather_data.parquet"))
    one = lake.read_positional_slice(spark, root, 2024, 4, 5, 8).collect()
    assert [(r["station"], r["datetime"], r["ta"]) for r in one] == [("06260", dt.datetime(2024, 4, 5, 8), 5.0)]
    month = lake.read_positional_month(spark, root, 2024, 4)
    assert month.count() == 3
    assert lake.positional_glob("r", 2024, 4, 5, 8).endswith("/2024/04/05/08/*/weather_data.parquet")


def _write_gz_csv(path, text):
    with gzip.open(path, "wt", newline="") as handle:
        handle.write(text)


def test_csv_sources_align_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    paths = [os.path.join(folder, f"m{i}.csv.gz") for i in range(3)]
    _write_gz_csv(paths[0], "a,b\n1,2\n1,2\n")
    _write_gz_csv(paths[1], "b,a\n4,3\n")
    _write_gz_csv(paths[2], "a\n5.5\n")
    text = csv_source.read_csv_text(spark, paths)
    got = sorted((r["source_file"], r["a"], r["b"]) for r in text.collect())
    assert got == [("m0.csv.gz", "1", "2"), ("m0.csv.gz", "1", "2"), ("m1.csv.gz", "3", "4"), ("m2.csv.gz", "5.5", None)]
    inferred = csv_source.read_csv_inferred(spark, paths)
    assert dict(inferred.dtypes)["a"] == "double"
    assert sorted(r["a"] for r in inferred.collect()) == [1.0, 1.0, 3.0, 5.5]


def test_zone_lookup_csv(spark):
    # A made-up two-row lookup for the test.
    folder = tempfile.mkdtemp(prefix="zones-")
    path = os.path.join(folder, "zones.csv")
    with open(path, "w") as handle:
        handle.write('LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n265,Unknown,,\n')
    rows = csv_source.read_zone_lookup_csv(spark, path).collect()
    assert rows[0]["LocationID"] == 1 and rows[1]["Zone"] is None


def _encode_grid(row: dict) -> bytes:
    sink = io.BytesIO()
    table = pa.Table.from_pylist([row], schema=pa.schema(
        [(f.name, pa.list_(pa.float64()) if f.name in ("lat", "lon", "height") else
          pa.list_(pa.int64()) if f.name == "time" else
          pa.list_(pa.string()) if f.name in ("station", "stationname", "wsi") else
          pa.binary() if f.name == "iso_dataset" else
          pa.list_(pa.list_(pa.float64())))
         for f in SNAPSHOT_GRID_SCHEMA.fields if f.name not in ("filename", "created")]))
    pq.write_table(table, sink)
    return sink.getvalue()


def _decode_grid(payload: bytes) -> dict:
    return pq.read_table(io.BytesIO(payload)).to_pylist()[0]


def test_payload_files_decode_into_rows(spark):
    # A made-up feed file for the test.
    folder = tempfile.mkdtemp(prefix="payloads-")
    grid = {"station": ["a", "b"], "time": [1712300000000000000, 1712300600000000000],
            "D1H": [[1.0, 2.0], [float("nan"), 4.0]], "stationname": ["A", "B"]}
    with open(os.path.join(folder, "OBS_202404050810.nc"), "wb") as handle:
        handle.write(_encode_grid(grid))
    listing = files.file_listing(spark, folder, "*.nc").collect()
    assert listing[0]["filename"] == "OBS_202404050810.nc" and listing[0]["size"] > 0
    grids = files.decode_grids(files.read_payloads(spark, folder, "*.nc"), _decode_grid)
    rows = feed.flatten_deliveries(grids).collect()
    cells = {(r["station"], r["time"]): r["D1H"] for r in rows}
    assert len(rows) == 4 and cells[("b", 1712300000000000000)] is None and cells[("b", 1712300600000000000)] == 4.0
    assert all(r["datetime"] == dt.datetime(2024, 4, 5, 8, 10) for r in rows)


def test_tables_overwrite_and_append_then_views_follow(spark):
    rows = obs(spark, [{"station": "1", "stationname": "A", "D1H": 55.0, "datetime": dt.datetime(2024, 4, 1, 12)}])
    from stationlake.plans.warehouse import publish_rainy_view, warehouse_rows

    table = "edge_wh.weather_data"
    writers.replace_table(warehouse_rows(rows), table)
    writers.replace_table(warehouse_rows(rows), table)
    view = publish_rainy_view(spark, table, view="edge_wh.rain_view", temporary=False)
    assert spark.table(view).first()["count_stationname"] == 1
    writers.append_table(warehouse_rows(rows), table)
    assert spark.table(table).count() == 2
    assert spark.table(view).first()["count_stationname"] == 2


def test_jdbc_replace_on_embedded_database(spark):
    url = "jdbc:derby:memory:stationlake_tests;create=true"
    df = spark.createDataFrame([(1, "N", 2.5), (1, "N", 2.5), (2, None, None)], "vendorid tinyint, flag string, d double")
    try:
        writers.replace_jdbc_table(df, url, "trips.green_taxi", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    except Exception as err:
        pytest.skip(f"embedded Derby not loadable: {err}")
    writers.replace_jdbc_table(df, url, "trips.green_taxi", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    back = spark.read.jdbc(url, "trips.green_taxi", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    assert sorted((r[0], r[1], r[2]) for r in back.collect()) == [(1, "N", 2.5), (1, "N", 2.5), (2, None, None)]
    assert [c.lower() for c in back.columns] == ["vendorid", "flag", "d"]


def test_incremental_landing_and_load_equal_batch(spark):
    data_dir = f"{data_root()}/sf0.1"
    work = tempfile.mkdtemp(prefix="incremental-")
    grids = tables.snapshot_grids(spark, data_dir)
    listing = tables.feed_files(spark, data_dir)
    deliveries = os.path.join(work, "deliveries")
    os.makedirs(deliveries)
    # Deliveries arrive in three groups; the last holds the oldest snapshots (late files).
    ordered = grids.withColumn("_g", F.when(F.col("filename") < "STNOBS_10M_L2_R00_202404100000.nc", 2)
                               .when(F.col("filename") < "STNOBS_10M_L2_R00_202404110000.nc", 0).otherwise(1))
    lake_root = os.path.join(work, "lake")
    for group in (0, 1, 2):
        ordered.where(F.col("_g") == group).drop("_g").write.parquet(os.path.join(deliveries, f"g{group}"))
        landing.land_deliveries(spark, deliveries + "/*", listing, lake_root, os.path.join(work, "ck-land"))
        landing.load_warehouse(spark, lake_root, "incr.weather_data", os.path.join(work, "ck-load"))
    # A run with nothing new changes nothing.
    landing.land_deliveries(spark, deliveries + "/*", listing, lake_root, os.path.join(work, "ck-land"))
    held = lake.read_lake(spark, lake_root).select(*OBSERVATION_SCHEMA.fieldNames())
    assert_same_rows(held.collect(), feed.weather_feed_landing(spark, data_dir).collect())
    from stationlake.plans.warehouse import warehouse_rows

    loaded = spark.table("incr.weather_data").select(*warehouse_rows(held).columns)
    assert_same_rows(loaded.collect(), warehouse_rows(held).collect())


def test_landing_does_not_depend_on_batches(spark):
    """One delivery per run: two networks in a snapshot, a late listing, then a malformed redelivery."""
    work = tempfile.mkdtemp(prefix="landing-order-")
    deliveries, lake_root = os.path.join(work, "deliveries"), os.path.join(work, "lake")
    grids = tables.snapshot_grids(spark, f"{data_root()}/sf0.01")
    first = grids.where(~feed.malformed(grids)).orderBy("filename", "created").limit(1)
    second = first.withColumn("filename", F.regexp_replace("filename", "_R[0-9]+_", "_R98_"))
    # Made up for the test: a redelivery whose temperatures miss a station.
    broken = first.withColumn("created", F.expr("created + INTERVAL 1 DAY")).withColumn("ta", F.expr("slice(ta, 2, size(ta))"))
    names = [first.first()["filename"], second.first()["filename"]]
    listing = spark.createDataFrame([(n, 10) for n in names], "filename string, size long")
    arrived = None
    for number, (delivery, listed) in enumerate([(first, names), (second, names[:1]), (None, names), (broken, names)]):
        if delivery is not None:
            delivery.write.parquet(os.path.join(deliveries, f"d{number}"))
            arrived = delivery if arrived is None else arrived.union(delivery)
        known = listing.where(F.col("filename").isin(listed))
        landing.land_deliveries(spark, deliveries + "/*", known, lake_root, os.path.join(work, "checkpoint"))
        held = lake.read_lake(spark, lake_root).select(*OBSERVATION_SCHEMA.fieldNames())
        expected = feed.landed_rows(known, arrived).collect()
        assert expected
        assert_same_rows(held.collect(), expected)


def test_snapshot_emptied_by_a_redelivery_leaves_the_warehouse(spark):
    work = tempfile.mkdtemp(prefix="landing-emptied-")
    deliveries, lake_root, kept = (os.path.join(work, n) for n in ("deliveries", "lake", "lake/_deliveries"))
    grids = tables.snapshot_grids(spark, f"{data_root()}/sf0.01")
    first = grids.where(~feed.malformed(grids)).orderBy("filename", "created").limit(1)
    name = first.first()["filename"]
    # Made up for the test: the next day's snapshot, and a redelivery whose temperatures miss a station.
    later = first.withColumn("filename", F.lit("STNOBS_10M_L2_R00_202404151200.nc"))
    broken = first.withColumn("created", F.expr("created + INTERVAL 1 DAY")).withColumn("ta", F.expr("slice(ta, 2, size(ta))"))
    listing = spark.createDataFrame([(name, 10), ("STNOBS_10M_L2_R00_202404151200.nc", 10)], "filename string, size long")
    for number, (delivery, files) in enumerate([(first.union(later), {name, "later"}), (broken, {"later"})]):
        delivery.write.parquet(os.path.join(deliveries, f"d{number}"))
        landing.land_deliveries(spark, deliveries + "/*", listing, lake_root, os.path.join(work, "ck"))
        for table in ("emptied.weather_data", f"{work}/history"):
            landing.load_warehouse(spark, lake_root, table, os.path.join(work, "ck-" + table.replace("/", "-")))
            loaded = spark.read.parquet(table) if "/" in table else spark.table(table)
            assert loaded.select("date").distinct().count() == len(files)
            assert loaded.count() == len(files) * first.selectExpr("size(station) AS n").first()["n"]
    plan = plan_text(landing.deliveries_of(spark, kept, ["202404151200"]))
    assert any("PartitionFilters" in line and "20240415" in line for line in plan.splitlines())


def test_weather_views_pipeline_over_lake_slice(spark):
    data_dir = f"{data_root()}/sf0.01"
    lake_root = tempfile.mkdtemp(prefix="views-lake-")
    feed.land(weather.tables.observations(spark, data_dir), lake_root)
    result = pipelines.weather_views_pipeline(spark, lake_root, 2024, 4, 10, 12, table="pipe.weather_data")
    want = weather.tables.observations(spark, data_dir).where(
        (F.col("datetime") >= "2024-04-10 12:00:00") & (F.col("datetime") < "2024-04-10 13:00:00")
    )
    assert spark.table(result.table).count() == want.count()
    assert spark.table(result.sunlight_view).count() >= 1


def test_warehouse_fingerprint_lets_distinct_row_jobs_prune_columns(spark):
    data_dir = f"{data_root()}/odd"
    from stationlake.plans.warehouse import warehouse_rows

    observations = tables.observations(spark, data_dir)
    writers.replace_table(warehouse_rows(observations), "fp_wh.weather_data")
    stored = spark.table("fp_wh.weather_data")
    assert_same_rows(weather.daily_summary(stored).collect(), weather.daily_summary(observations).collect())
    read = [line for line in plan_text(weather.daily_summary(stored)).splitlines() if "ReadSchema" in line]
    assert read and "gffs" not in read[0] and "_fp_hi" in read[0]


def test_typed_csv_scan_quarantines_bad_text(spark):
    # Made-up trip rows for the test; the second one is corrupted on purpose.
    from stationlake.plans import trips as trip_plans
    from stationlake.sources.schemas import TRIP_COLUMNS

    folder = tempfile.mkdtemp(prefix="typed-csv-")
    good = ["2", "2019-09-18 08:00:00", "2019-09-18 08:10:00", "N", "1", "74", "75", "1", "1.5", "7.0", "0.5",
            "0.5", "1.0", "0.0", "", "0.3", "9.3", "1", "1", ""]
    bad = list(good)
    bad[7] = "1.5"  # a fractional passenger count
    path = os.path.join(folder, "green_tripdata_2019-09.csv.gz")
    _write_gz_csv(path, ",".join(TRIP_COLUMNS) + "\n" + ",".join(good) + "\n" + ",".join(bad) + "\n")
    typed, rejected = trip_plans.typed_from_csv(spark, [path])
    rows = typed.collect()
    assert len(rows) == 1 and rows[0]["passenger_count"] == 1 and rows[0]["source_file"] == "green_tripdata_2019-09.csv.gz"
    assert [r["failed_column"] for r in rejected.collect()] == ["passenger_count"]


def test_backfill_and_analysis_pipelines(spark):
    data_dir = f"{data_root()}/sf0.01"
    lake_root = tempfile.mkdtemp(prefix="backfill-lake-")
    feed.land(tables.observations(spark, data_dir), lake_root)
    first = pipelines.weather_backfill_pipeline(spark, lake_root, 2024, 4, table="pipe.history").count()
    again = pipelines.weather_backfill_pipeline(spark, lake_root, 2024, 4, table="pipe.history").count()
    from stationlake.plans.warehouse import warehouse_rows

    landed = tables.observations(spark, data_dir)
    in_april = landed.where((obs_time() >= "2024-04-01 00:00:00") & (obs_time() < "2024-05-01 00:00:00"))
    dates = warehouse_rows(in_april).select("date").distinct()
    expected = warehouse_rows(landed).join(dates, "date", "left_semi").count()
    assert first == again == expected
    profile = pipelines.profile_month(lake.read_lake(spark, lake_root, 2024, 4))
    assert profile.row_count == in_april.count() and len(profile.preview) == 5
    answers = pipelines.taxi_analysis_pipeline(spark, data_dir, table="pipe.green_tripdata")
    from stationlake.plans import trips as trip_plans

    assert answers.trips_on_day == trip_plans.trip_count_on_day(spark, data_dir).first()["trips"] - trip_plans.count_on_day(
        trip_plans.typed(spark, data_dir).where(F.col("source_file") != "green_tripdata_2019-09.csv.gz")).first()["trips"]
    assert lake.slice_of(dt.datetime(2024, 4, 5, 8, 30)) == {"year": 2024, "month": 4, "day": 5, "hour": 8}

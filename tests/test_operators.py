"""Operators on small rows built here, checked against brute force."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from stationlake.operators.rows import distinct_rows
from stationlake.operators.spatial import nearest_neighbours
from stationlake.plans import feed, trips, weather
from stationlake.sources.schemas import OBSERVATION_SCHEMA

NAN = float("nan")


def obs_rows(spark, rows):
    """Observation rows from dicts; unspecified columns are null."""
    names = OBSERVATION_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], OBSERVATION_SCHEMA)


def t(h, m=0, day=1, month=4):
    return dt.datetime(2024, month, day, h, m)


def test_distinct_rows_treat_nan_equal_and_separate_shifted_nulls(spark):
    df = spark.createDataFrame(
        [("a", None, "x", NAN), ("a", "x", None, NAN), ("a", None, "x", NAN), ("a", None, "x", -0.0), ("a", None, "x", 0.0)],
        "k string, b string, c string, v double",
    )
    assert distinct_rows(df, ["k"], keys=["k"]).count() == 3


def test_rain_view_counts_names_and_null_group(spark):
    rows = [
        {"station": "1", "stationname": "A", "D1H": 50.0}, {"station": "1", "stationname": "A", "D1H": 60.0},
        {"station": "2", "stationname": "B", "D1H": 49.9}, {"station": "2", "stationname": "B"},
        {"station": "3", "stationname": "C", "D1H": NAN}, {"station": "4", "stationname": None, "D1H": 55.0},
    ]
    obs_rows(spark, rows).createOrReplaceTempView("edge_weather")
    from stationlake.plans.warehouse import publish_rainy_view

    view = publish_rainy_view(spark, "edge_weather", view="edge_rain")
    got = {(r[0], r[1]) for r in spark.table(view).collect()}
    assert got == {("A", 2), (None, 0)}


def test_sunlight_view_orders_and_ignores_nan(spark):
    rows = [
        {"station": "1", "datetime": t(10, day=1), "Q24H": 10.0},
        {"station": "1", "datetime": t(11, day=1), "Q24H": 30.0},
        {"station": "1", "datetime": t(12, day=1), "Q24H": NAN},
        {"station": "1", "datetime": t(10, day=2)},
        {"station": "1"},
    ]
    got = weather.warehouse.daily_max_sunlight(obs_rows(spark, rows)).collect()
    assert [(r[0], r[1]) for r in got] == [(None, dt.date(2024, 4, 2)), (30.0, dt.date(2024, 4, 1)), (None, None)]


def test_station_flags_show_both_values(spark):
    rows = [{"station": "1", "stationname": "S", "iso_dataset": None}, {"station": "1", "stationname": "S"},
            {"station": "1", "stationname": "S", "iso_dataset": b"x"}]
    got = sorted(r["iso_dataset"] for r in weather.station_flags(obs_rows(spark, rows)).collect())
    assert got == [False, True]


def test_rain_spells_chain_across_days(spark):
    times = [t(23, 30, day=1), t(23, 40, day=1), t(23, 50, day=1), t(0, 0, day=2), t(0, 10, day=2),
             t(0, 30, day=2), t(0, 40, day=3)]
    rows = [{"station": "9", "datetime": x, "D1H": float(i + 1)} for i, x in enumerate(times)]
    rows.append({"station": "9", "datetime": t(0, 20, day=2), "D1H": 0.0})
    rows.append({"station": "9", "datetime": t(0, 30, day=2), "D1H": NAN})
    got = sorted((r["spell_start"], r["spell_end"], r["snapshots"], r["max_d1h"])
                 for r in weather.spells(obs_rows(spark, rows)).collect())
    assert got == [
        (t(23, 30, day=1), t(0, 10, day=2), 5, 5.0),
        (t(0, 30, day=2), t(0, 30, day=2), 1, 6.0),
        (t(0, 40, day=3), t(0, 40, day=3), 1, 7.0),
    ]


def test_rolling_mean_and_gap_fill_cross_midnight(spark):
    rows = [
        {"station": "5", "datetime": t(23, 10, day=1), "ta": 1.0},
        {"station": "5", "datetime": t(23, 50, day=1), "ta": 3.0},
        {"station": "5", "datetime": t(0, 10, day=2), "ta": NAN},
        {"station": "5", "datetime": t(0, 50, day=2)},
        {"station": "6", "datetime": t(0, 30, day=2), "ta": 7.0},
    ]
    df = obs_rows(spark, rows)
    rolled = {(r["station"], r["obs_time"]): (r["ta_mean_1h"], r["values"])
              for r in weather.rolling_hour_mean(df).collect()}
    # (23:10, 00:10] leaves out 23:10; the NaN at 00:10 is missing.
    assert rolled[("5", t(0, 10, day=2))] == (3.0, 1)
    assert rolled[("5", t(0, 50, day=2))] == (None, 0)
    filled = {(r["station"], r["obs_time"]): (r["observed_ta"], r["ta"], r["filled"]) for r in weather.gap_fill(df).collect()}
    assert filled[("5", t(0, 10, day=2))] == (None, 3.0, True)
    assert filled[("5", t(0, 30, day=2))] == (None, 3.0, True)
    # 23:50 is exactly an hour before 00:50 and still carries forward.
    assert filled[("5", t(0, 50, day=2))] == (None, 3.0, True)
    assert ("6", t(0, 10, day=2)) not in filled


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(7)
    points = [(f"s{i:03d}", rng.uniform(50, 54), rng.uniform(3, 7)) for i in range(40)]
    points += [("pole", 89.9, 10.0), ("pole2", 89.95, -170.0), ("east", 10.0, 179.9), ("west", 10.0, -179.95),
               ("lonely", -45.0, -120.0), ("twin_a", 0.0, 0.0), ("twin_b", 0.0, 0.0)]
    df = spark.createDataFrame(points, "id string, lat double, lon double")
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in nearest_neighbours(df, cell_deg=1.0).collect()}
    for pid, la, lo in points:
        best = min(((_haversine((la, lo), (qa, qo)), q) for q, qa, qo in points if q != pid))
        assert got[pid][0] == best[1], pid
        assert math.isclose(got[pid][1], best[0], rel_tol=1e-9, abs_tol=1e-9)


def test_valid_trips_filter(spark):
    df = spark.createDataFrame(
        [(1, 2.0), (0, 2.0), (1, 0.0), (0, 0.0), (None, 2.0), (1, -1.0), (1, NAN)],
        "passenger_count int, trip_distance double",
    )
    assert [tuple(r) for r in trips.valid_trips(df).collect()] == [(1, 2.0)]


def test_trip_count_on_day_bounds(spark):
    df = spark.createDataFrame(
        [("2019-09-17 23:59:59",), ("2019-09-18 00:00:00",), ("2019-09-18 23:59:59",), ("2019-09-19 00:00:00",)], "p string"
    ).select(F.col("p").cast("timestamp_ntz").alias("lpep_pickup_datetime"))
    assert trips.count_on_day(df).first()["trips"] == 2


def test_longest_trip_tie_goes_to_earliest_pickup(spark):
    base = [("2019-09-20 10:00:00", 900), ("2019-09-10 10:00:00", 900), ("2019-09-01 10:00:00", None),
            ("2019-09-02 10:00:00", -60)]
    df = spark.createDataFrame(base, "p string, s int").select(
        F.col("p").cast("timestamp_ntz").alias("lpep_pickup_datetime"),
        F.when(F.col("s").isNotNull(), F.timestamp_add("SECOND", F.col("s"), F.col("p").cast("timestamp_ntz")))
        .alias("lpep_dropoff_datetime"),
    )
    assert trips.longest_trip(df).first()["lpep_pickup_date"] == dt.date(2019, 9, 10)
    assert trips.longest_trip(df.limit(0)).count() == 0


def test_union_months_aligns_by_name(spark):
    a = spark.createDataFrame([(1, 2), (1, 2)], "a int, b int")
    b = spark.createDataFrame([(4, 3)], "b int, a int")
    c = spark.createDataFrame([(5,)], "a int")
    got = sorted(tuple(r) for r in trips.union_months([a, b, c]).collect())
    assert got == [(1, 2), (1, 2), (3, 4), (5, None)]


def test_newest_file_is_by_creation_time(spark):
    df = spark.createDataFrame(
        [("X_202401010000.nc", t(5)), ("X_202401010010.nc", t(3))], "filename string, created timestamp_ntz"
    )
    assert feed.newest_files(df).first()["filename"] == "X_202401010000.nc"


def test_grid_cells_and_malformed_flags(spark):
    from stationlake.operators.grid import grid_cells, malformed
    from stationlake.sources.schemas import SNAPSHOT_GRID_SCHEMA

    names = SNAPSHOT_GRID_SCHEMA.fieldNames()
    good = {"filename": "X_202404050810.nc", "created": t(8, 12, day=5), "station": ["a", "b"],
            "time": [1, 2], "D1H": [[1.0, 2.0], [NAN, 4.0]], "ta": None, "stationname": ["A", None]}
    short = dict(good, filename="X_202404050820.nc", ta=[[1.0, 1.0]])
    ragged = dict(good, filename="X_202404050830.nc", D1H=[[1.0], [2.0, 3.0]])
    df = spark.createDataFrame([tuple(g.get(n) for n in names) for g in (good, short, ragged)], SNAPSHOT_GRID_SCHEMA)
    flags = {r["filename"]: r["bad"] for r in df.select("filename", malformed(df).alias("bad")).collect()}
    assert flags == {"X_202404050810.nc": False, "X_202404050820.nc": True, "X_202404050830.nc": True}
    cells = grid_cells(df.where(F.col("filename") == "X_202404050810.nc"))
    got = sorted((r["station"], r["time"], r["D1H"], r["ta"], r["stationname"]) for r in cells.collect())
    assert got == [("a", 1, 1.0, None, "A"), ("a", 2, 2.0, None, "A"), ("b", 1, None, None, None), ("b", 2, 4.0, None, None)]


def test_keep_rows_treats_null_as_false(spark):
    from stationlake.operators.rows import keep_rows

    df = spark.createDataFrame([(1, True), (2, False), (3, None), (4, True)], "id int, ok boolean")
    assert sorted(r["id"] for r in keep_rows(df, F.col("ok")).collect()) == [1, 4]
    assert keep_rows(df, F.col("ok")).columns == ["id", "ok"]


def test_a_dry_time_between_two_steps_ends_a_rain_spell(spark):
    rows = [{"station": "1", "datetime": t(10, m), "D1H": rain} for m, rain in ((0, 5.0), (5, 0.0), (10, 7.0), (20, 8.0))]
    got = sorted((r["spell_start"], r["spell_end"], r["snapshots"]) for r in weather.spells(obs_rows(spark, rows)).collect())
    assert got == [(t(10), t(10), 1), (t(10, 10), t(10, 20), 2)]


def test_several_nearest_neighbours_against_brute_force(spark):
    rng = random.Random(11)
    points = [(f"p{i:02d}", rng.uniform(50, 54), rng.uniform(3, 7)) for i in range(40)] + [("far", -60.0, 170.0)]

    def distance(a, b):
        la, lb = math.radians(a[1]), math.radians(b[1])
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(h))

    found = nearest_neighbours(spark.createDataFrame(points, "id string, lat double, lon double"), k=3).collect()
    for p in points:
        best = sorted((distance(p, q), q[0]) for q in points if q is not p)[:3]
        assert sorted(r["nearest_id"] for r in found if r["id"] == p[0]) == sorted(q for _, q in best)

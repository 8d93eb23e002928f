"""Value versions, sensor alerts, network jobs and zone communities."""

import datetime as dt
import itertools
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from stationlake.operators.segments import best_segments
from stationlake.plans import network, network_sql, versions, versions_sql, zones
from stationlake.sources import tables
from stationlake.sources.schemas import OBSERVATION_SCHEMA
from stationlake.streaming import sensor_alerts
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (versions.weather_as_known_at, versions_sql.WEATHER_AS_KNOWN_AT_SQL, "sf0.1"),
    (versions.weather_as_known_at, versions_sql.WEATHER_AS_KNOWN_AT_SQL, "odd"),
    (sensor_alerts.dead_sensor_alerts, versions_sql.DEAD_SENSOR_ALERTS_SQL, "odd"),
    (network.temperature_map, network_sql.TEMPERATURE_MAP_SQL, "odd"),
]


@pytest.mark.parametrize("job,statement,folder", CASES, ids=[f"{c[0].__name__}-{c[2]}" for c in CASES])
def test_job_matches_sql(spark, job, statement, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duck_for(data_dir).execute(statement).fetchall())


def observations(spark, rows):
    """Observation rows from (station, minutes after a fixed start, temperature)."""
    start = dt.datetime(2024, 4, 1, 23, 0)
    made = spark.createDataFrame([(s, start + dt.timedelta(minutes=m), t) for s, m, t in rows],
                                 "station string, datetime timestamp_ntz, ta double")
    names = [f"`{f.name}`" if f.name in made.columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
             for f in OBSERVATION_SCHEMA.fields]
    return made.selectExpr(*names)


def test_values_are_known_from_delivery_to_correction(spark):
    # Made up for the test: a delivery, its repeat, a correction, and one that lacks the value.
    first = tables.snapshot_grids(spark, f"{data_root()}/sf0.01").orderBy("filename", "created").limit(1).withColumn(
        "station", F.array(F.lit("1"))).withColumn("time", F.array(F.lit(7).cast("long")))
    names = [c for c in first.columns if c not in ("filename", "created", "station", "time")]
    bare = first.withColumns({c: F.lit(None).cast(first.schema[c].dataType) for c in names})
    day = lambda n: dt.datetime(2024, 4, n)
    given = [(1, 5.0), (2, 5.0), (3, 6.0), (4, None), (5, 6.0)]
    grids = None
    for n, value in given:
        one = bare.withColumn("created", F.lit(day(n)).cast("timestamp_ntz")).withColumn(
            "ta", F.array(F.array(F.lit(value).cast("double"))))
        grids = one if grids is None else grids.union(one)
    found = versions.value_versions(grids)
    spans = sorted((r.value, r.known_from, r.known_to) for r in found.collect())
    assert spans == [(5.0, day(1), day(3)), (6.0, day(3), day(4)), (6.0, day(5), None)]
    for n, value in given:
        assert [r.value for r in versions.known_at(found, day(n)).collect()] == ([] if value is None else [value])


def test_alerts_open_early_and_follow_late_rows(spark):
    work = tempfile.mkdtemp(prefix="alerts-")
    source = os.path.join(work, "files")

    def after(rows, number):
        observations(spark, rows).write.parquet(f"{source}/part={number}")
        found = sensor_alerts.alerts_from_files(spark, source + "/*", f"{work}/state")
        start = dt.datetime(2024, 4, 1, 23, 0)
        minutes = lambda t: None if t is None else int((t - start).total_seconds() // 60)
        return sorted((r.station, minutes(r.last_value_at), minutes(r.alerted_at), minutes(r.resumed_at), r.missed_reports)
                      for r in found.collect())

    # The station falls silent before midnight; "b" never has a temperature and raises nothing.
    assert after([("a", 0, 1.0), ("a", 50, None), ("b", 0, None), ("b", 10, None)], 0) == []
    assert after([("a", 70, float("nan")), ("a", 70, None)], 1) == [("a", 0, 70, None, 2)]
    assert after([("a", 90, None), ("a", 100, 2.0)], 2) == [("a", 0, 70, 100, 3)]
    # A late value splits the silence, and one run becomes too short for an alert.
    assert after([("a", 60, 3.0)], 3) == [("a", 60, 90, 100, 2)]
    assert after([("a", 90, 3.0)], 4) == []


def test_a_backlog_rebuilds_each_day_once(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="alerts-")
    for n in range(5):
        observations(spark, [("a", 10 * n, None if n in (1, 2) else 1.0)]).coalesce(1).write.parquet(f"{work}/files/part={n}")
    built, daily_runs = [], sensor_alerts.daily_runs
    monkeypatch.setattr(sensor_alerts, "daily_runs", lambda held, missed: built.append(held.count()) or daily_runs(held, missed))
    for _ in range(2):
        found = sensor_alerts.alerts_from_files(spark, f"{work}/files/*", f"{work}/state", files_per_batch=1).collect()
        assert [(r.station, r.missed_reports, r.resumed_at - r.last_value_at) for r in found] == [("a", 2, dt.timedelta(minutes=30))]
    assert built == [5]


def test_offsets_solve_the_network(spark):
    pick = random.Random(4)
    rows = [(f"s{s}", 10 * t, pick.gauss(10, 5) + s) for t in range(60) for s in range(9) if s // 3 != 2 and pick.random() < 0.6]
    rows += [("t1", 3, 1.0), ("t2", 3, 4.0), ("t2", 13, 0.0), ("t3", 13, 1.0), ("alone", 7, 5.0), ("alone", 7, None)]
    found = {r.station: r for r in network.network_offsets(observations(spark, rows)).collect()}
    values = [(s, m, v) for s, m, v in rows if v is not None]
    stations, times = sorted({r[0] for r in values}), sorted({r[1] for r in values})
    matrix = np.zeros((len(values), len(stations) + len(times)))
    for i, (s, m, _) in enumerate(values):
        matrix[i, stations.index(s)] = matrix[i, len(stations) + times.index(m)] = 1
    exact = np.linalg.lstsq(matrix, np.array([v for *_, v in values]), rcond=None)[0][: len(stations)]
    for group in ({s for s in stations if s[0] == "s"}, {"t1", "t2", "t3"}, {"alone"}):
        mean = np.mean([exact[stations.index(s)] for s in group])
        for s in group:
            assert abs(found[s].ta_offset - (exact[stations.index(s)] - mean)) < 1e-6
            assert found[s].station_group == min(group) and found[s]["values"] == sum(v[0] == s for v in values)
    assert network.network_offsets(observations(spark, rows).limit(0)).collect() == []


def split_cost(values, borders, penalty):
    return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, borders)) + penalty * len(borders)


def test_segments_equal_brute_force():
    pick = random.Random(6)
    for trial in range(150):
        n = pick.randrange(1, 10)
        values = np.array([float(pick.choice([0, 0, 1, 4, 4])) for _ in range(n)])
        penalty = pick.choice([0.5, 1.0, 3.0])
        splits = [b for k in range(n) for b in itertools.combinations(range(1, n), k)]
        best = min(splits, key=lambda b: (round(split_cost(values, list(b), penalty), 7), len(b), b))
        assert tuple(best_segments(values, penalty)) == best


def test_level_shifts_and_seasonal_parts(spark):
    days = [dt.date(2024, 4, 1) + dt.timedelta(d) for d in range(20)]
    rows = [("a", d, 1.0 if i < 12 else 5.0) for i, d in enumerate(days)] + [("b", d, 2.0) for d in days]
    found = network.level_shifts(spark.createDataFrame(rows, "station string, date date, level double")).collect()
    assert [tuple(r) for r in found] == [("a", days[12], 1.0, 5.0)]
    # A rising trend with a daily wave is taken apart again.
    hourly = [("a", 60 * h, float(0.01 * h + 3 * np.sin(2 * np.pi * h / 24))) for h in range(24 * 12) if h % 31]
    parts = network.trend_and_cycle(observations(spark, hourly)).collect()
    assert all(abs(r.trend + r.daily_cycle + r.remainder - r.ta) < 1e-9 for r in parts)
    middle = [r for r in parts if dt.datetime(2024, 4, 6) < r.hour < dt.datetime(2024, 4, 9)]
    assert middle and all(abs(r.remainder) < 0.4 for r in middle)


def modularity(weights, group):
    degree, total = weights.sum(axis=1), weights.sum()
    same = np.equal.outer(group, group)
    return (weights * same).sum() / total - (np.outer(degree, degree) * same).sum() / total**2


def partitions(n):
    if n == 0:
        yield ()
        return
    for rest in partitions(n - 1):
        for g in range(max(rest, default=-1) + 2):
            yield (*rest, g)

"""Predictive jobs on rows built here with a planted signal, scored on held-out rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stationlake.plans import models
from stationlake.sources.schemas import OBSERVATION_SCHEMA


def test_nowcast_learns_a_planted_signal(spark):
    rng = random.Random(3)
    names = OBSERVATION_SCHEMA.fieldNames()
    rows = []
    start = dt.datetime(2024, 4, 1)
    for station in ("s1", "s2", "s3"):
        humid = [rng.random() < 0.2 for _ in range(600)]
        for i in range(600):
            when = start + dt.timedelta(minutes=10 * i)
            # Rain follows an hour after a humid report (made-up weather for the test).
            rained = i >= 6 and humid[i - 6]
            rec = {"station": station, "datetime": when, "rh": 99.0 if humid[i] else rng.uniform(40, 80),
                   "D1H": 55.0 if rained else rng.choice([0.0, 10.0]), "ta": rng.uniform(0, 20)}
            rows.append(tuple(rec.get(n) for n in names))
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    scored = models.rain_nowcast(df)
    acc = scored.agg(F.avg((F.col("rain_next_hour") == F.col("predicted")).cast("double"))).first()[0]
    assert scored.count() > 300
    assert acc > 0.95


def test_climate_clusters_separate_distinct_climates(spark):
    names = OBSERVATION_SCHEMA.fieldNames()
    rows = []
    for station, ta in (("cold1", -5.0), ("cold2", -4.0), ("warm1", 25.0), ("warm2", 26.0)):
        for i in range(20):
            rec = {"station": station, "ta": ta + (i % 3) * 0.1, "ff": 3.0, "rh": 80.0}
            rows.append(tuple(rec.get(n) for n in names))
    got = {r["station"]: r["cluster"] for r in models.climate_clusters(spark.createDataFrame(rows, OBSERVATION_SCHEMA), k=2).collect()}
    assert got["cold1"] == got["cold2"] != got["warm1"] == got["warm2"]


def test_tip_classifier_learns_a_planted_signal(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        distance = rng.uniform(0.5, 10)
        fare = 3 + 2.5 * distance
        pickup = dt.datetime(2020, 10, 1) + dt.timedelta(minutes=37 * i)
        # Long trips tip (made-up behaviour for the test).
        rows.append((pickup, pickup + dt.timedelta(minutes=5 + 3 * distance), 1, distance, fare,
                     2.0 if distance > 5 else 0.0, 1, 74 + i % 3, "x"))
    df = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                                     "passenger_count int, trip_distance double, fare_amount double, tip_amount double, "
                                     "payment_type int, PULocationID int, source_file string")
    zones = spark.createDataFrame([(74, "North", "Z74", "Boro Zone")], "LocationID long, Borough string, Zone string, service_zone string")
    scored = models.tip_classification(df, zones)
    acc = scored.agg(F.avg((F.col("tipped") == F.col("predicted")).cast("double"))).first()[0]
    assert 400 < scored.count() < 800
    assert acc > 0.9


def test_demand_forecast_matches_a_steady_history(spark):
    rows = []
    start = dt.datetime(2020, 10, 1)
    for day in range(28):
        for hour in (8, 17):
            for _ in range(3 if hour == 8 else 1):
                rows.append((start + dt.timedelta(days=day, hours=hour), 7))
    df = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp_ntz, PULocationID int")
    got = {(r["PULocationID"], r["hour"]): r["expected_pickups"] for r in models.demand_forecast(df).collect()}
    assert abs(got[(7, 8)] - 3.0) < 1e-9 and abs(got[(7, 17)] - 1.0) < 1e-9


def test_a_stray_date_does_not_move_the_forecast(spark):
    # Made-up trips: one a day, and one whose date lies far outside its file's month.
    rows = [(dt.datetime(2020, 10, d, 8), 7, "green_tripdata_2020-10.csv.gz") for d in range(1, 29)]
    stray = [(dt.datetime(2041, 1, 1, 8), 9, "green_tripdata_2020-10.csv.gz")]
    schema = "lpep_pickup_datetime timestamp_ntz, PULocationID int, source_file string"
    plain, with_stray = (sorted(models.demand_forecast(spark.createDataFrame(r, schema)).collect()) for r in (rows, rows + stray))
    assert plain == with_stray and plain[0]["forecast_date"] == dt.date(2020, 10, 29)

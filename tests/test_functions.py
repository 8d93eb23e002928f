"""Column functions on small rows built here, including awkward values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake.functions.filenames import file_time_token, lake_key, parse_file_time
from stationlake.functions.parsing import parse_integer
from stationlake.functions.payments import payment_type_description, register_payment_type_function
from stationlake.functions.time import local_date, local_hour, local_minute, nanos_to_timestamp
from stationlake.plans.trips import duration_seconds, lower_names


def test_file_name_token_time_and_key(spark):
    df = spark.createDataFrame(
        [("/tmp/a_b/OBS__X_202404050810.nc",), ("OBS_202413112350.nc",), ("noseparator",), ("X_20240405081.nc",),
         ("X_202402300810.nc",), (None,)],
        "f string",
    )
    rows = df.select(
        file_time_token("f").alias("t"), parse_file_time(file_time_token("f")).alias("ts"),
    ).withColumn("k", lake_key("ts")).collect()
    assert rows[0]["t"] == "202404050810"
    assert rows[0]["ts"] == dt.datetime(2024, 4, 5, 8, 10)
    assert rows[0]["k"] == "2024/04/05/08/10"
    assert rows[1]["ts"] is None and rows[1]["k"] is None
    assert rows[2]["t"] == "noseparator" and rows[2]["ts"] is None
    assert rows[3]["ts"] is None
    assert rows[4]["ts"] is None
    assert rows[5]["t"] is None


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam", "America/New_York"])
def test_local_calendar_is_independent_of_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(1712874600000000000,), (1711846200000000000,), (1711846800000000000,), (1729989000000000000,),
             (1729992600000000000,)],
            "ns long",
        ).select(nanos_to_timestamp("ns").alias("t"))
        rows = df.select(local_date("t").alias("d"), local_hour("t").alias("h"), local_minute("t").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (rows[0]["d"], rows[0]["h"], rows[0]["m"]) == (dt.date(2024, 4, 12), 0, 30)
    # 2024-03-31 00:50 and 01:00 UTC: local 01:50 and 03:00 (clock change)
    assert (rows[1]["h"], rows[1]["m"]) == (1, 50)
    assert (rows[2]["h"], rows[2]["m"]) == (3, 0)
    # 2024-10-27 00:30 and 01:30 UTC: both local 02:30
    assert (rows[3]["h"], rows[3]["m"]) == (2, 30)
    assert (rows[4]["h"], rows[4]["m"]) == (2, 30)


def test_nanoseconds_truncate_to_microseconds(spark):
    row = spark.createDataFrame([(1712874600123456789,)], "ns long").select(nanos_to_timestamp("ns").alias("t")).first()
    assert row["t"] == dt.datetime(2024, 4, 11, 22, 30, 0, 123456)


def test_integer_text(spark):
    df = spark.createDataFrame([("1",), ("1.0",), (None,), ("1.5",), ("300",), ("-2",), ("2.00",), (" 1",), ("",)], "s string")
    value, ok = parse_integer("s", "tinyint")
    rows = df.select(value.alias("v"), ok.alias("ok")).collect()
    assert [(r["v"], r["ok"]) for r in rows] == [
        (1, True), (1, True), (None, True), (None, False), (None, False), (-2, True), (2, True), (None, False),
        (None, False),
    ]


def test_payment_labels_and_sql_function(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (6,), (7,), (None,)], "p int")
    want = ["Credit Card", "Cash", "No Charge", "Dispute", "Unknown", "Voided Trip", "Unknown", "Unknown"]
    assert [r[0] for r in df.select(payment_type_description("p")).collect()] == want
    name = register_payment_type_function(spark)
    df.createOrReplaceTempView("codes")
    assert [r[0] for r in spark.sql(f"SELECT {name}(p) FROM codes").collect()] == want


def test_duration_is_wall_clock_under_any_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-11-01 00:30:00", "2020-11-01 02:30:00")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("lpep_pickup_datetime"),
            F.col("b").cast("timestamp_ntz").alias("lpep_dropoff_datetime"),
        )
        assert df.select(duration_seconds()).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_lower_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "VendorID int, PULocationID int, `Trip Type` int")
    assert lower_names(df, blanks_to_underscores=True).columns == ["vendorid", "pulocationid", "trip_type"]
    clash = spark.createDataFrame([(1, 2)], "A int, a2 int").toDF("A", "a")
    with pytest.raises(ValueError):
        lower_names(clash)


def test_text_ending_in_a_line_break_does_not_fit(spark):
    from stationlake.functions.filenames import parse_file_time
    from stationlake.functions.parsing import parse_integer

    df = spark.createDataFrame([("1\n", "202404010000\n"), ("1", "202404010000")], "n string, t string")
    rows = df.select(parse_integer("n", "int")[1].alias("ok"), parse_file_time("t").isNotNull().alias("timed")).collect()
    assert [tuple(r) for r in rows] == [(False, False), (True, True)]

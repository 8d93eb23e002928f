"""Property tests: Spark results against plain-Python statements of the same rules on generated rows."""

import datetime as dt
import math
import re
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlake.functions.parsing import parse_decimal, parse_integer
from stationlake.functions.time import local_date, local_hour, nanos_to_timestamp
from stationlake.operators.rows import distinct_rows
from stationlake.plans.trips import union_months

SETTINGS = settings(max_examples=12, deadline=None)


@SETTINGS
@given(st.lists(st.integers(min_value=1_600_000_000, max_value=1_800_000_000), min_size=1, max_size=40),
       st.sampled_from(["UTC", "Europe/Amsterdam", "Asia/Tokyo"]))
def test_local_calendar_matches_zoneinfo_under_any_session_zone(spark, seconds, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(s * 1_000_000_000 + 123,) for s in seconds], "ns long")
        got = df.select(nanos_to_timestamp("ns").alias("t")).select(
            local_date("t").alias("d"), local_hour("t").alias("h")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    zone = ZoneInfo("Europe/Amsterdam")
    for s, row in zip(seconds, got):
        local = dt.datetime.fromtimestamp(s, dt.timezone.utc).astimezone(zone)
        assert (row["d"], row["h"]) == (local.date(), local.hour)


TEXT = st.text(alphabet="0123456789.-", max_size=6) | st.integers(-40000, 40000).map(str) | st.none()


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_integer_and_decimal_text_follow_the_parsing_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    small, ok_small = parse_integer("s", "smallint")
    dec, ok_dec = parse_decimal("s")
    rows = df.select(small.alias("v"), ok_small.alias("ok"), dec.alias("d"), ok_dec.alias("okd")).collect()
    for text, row in zip(texts, rows):
        if text is None:
            assert row["ok"] and row["v"] is None and row["okd"] and row["d"] is None
            continue
        int_like = re.fullmatch(r"-?[0-9]+(\.0+)?", text)
        want = int(text.split(".")[0]) if int_like else None
        if want is not None and not -32768 <= want <= 32767:
            want = None
        assert row["v"] == want and row["ok"] == (want is not None)
        dec_like = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        assert row["okd"] == bool(dec_like)
        if dec_like:
            assert math.isclose(row["d"], float(text))


VALUE = st.sampled_from([None, 0.0, -0.0, 1.5, float("nan"), 2.0])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), VALUE, VALUE), min_size=1, max_size=30))
def test_distinct_rows_equal_exact_distinct(spark, rows):
    df = spark.createDataFrame(rows, "k string, x double, y double")

    def canon(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else v + 0.0
        return v

    want = {tuple(canon(v) for v in r) for r in rows}
    assert distinct_rows(df, ["k"]).count() == len(want)
    assert distinct_rows(df, ["k"], exact=True).count() == len(want)


@SETTINGS
@given(st.lists(st.integers(0, 5), min_size=1, max_size=4))
def test_union_keeps_every_row(spark, sizes):
    frames = [spark.createDataFrame([(i, j) for j in range(n)], "a int, b int") for i, n in enumerate(sizes)]
    frames = [f if i % 2 == 0 else f.select("b", "a") for i, f in enumerate(frames)]
    assert union_months(frames).count() == sum(sizes)
    assert union_months(frames).where(F.col("a") == F.col("a")).count() == sum(sizes)

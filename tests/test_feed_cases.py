"""Feed jobs on small deliveries built here: every backlog reason, redeliveries and landing."""

import datetime as dt

import pytest

from stationlake.plans import feed
from stationlake.sources.schemas import FEED_FILE_SCHEMA, SNAPSHOT_GRID_SCHEMA

NAN = float("nan")
T0 = 1712650200000000000  # 2024-04-09 08:10 UTC in epoch nanoseconds


def name(minute: int) -> str:
    return f"STNOBS_10M_L2_R00_2024040908{minute:02d}.nc"


def grid(filename, created, ta, d1h=None, stations=("06260", "06270")):
    return {"filename": filename, "created": created, "station": list(stations),
            "stationname": [f"S{s}" for s in stations], "time": [T0], "ta": ta,
            "D1H": d1h if d1h is not None else [[0.0] for _ in stations]}


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up deliveries and listing for the test; station codes and values are invented.
    c = dt.datetime(2024, 4, 9, 8, 15)
    later = dt.datetime(2024, 4, 9, 9, 0)
    grids = [
        grid(name(10), c, [[1.0], [2.0]]),                      # landable
        grid(name(20), c, [[1.0], [2.0]]),                      # redelivered below
        grid(name(20), later, [[1.5], [2.0]], [[NAN], [0.0]]),  # changes one ta and one D1H cell
        grid(name(30), c, [[1.0]]),                             # malformed: ta shorter than the station axis
        grid(name(40), c, [[1.0], [2.0]]),                      # listed with size 0
        grid(name(50), c, [[1.0]]),                             # not listed, and malformed
        grid(name(0), c, [[NAN], [NAN]], [[NAN], [NAN]]),       # redelivered, then malformed
        grid(name(0), later, [[1.0]]),
    ]
    listing = [(name(m), 0 if m == 40 else 100, c, c) for m in (0, 10, 20, 30, 40, 60)]  # 60 has no payload
    names = SNAPSHOT_GRID_SCHEMA.fieldNames()
    g = spark.createDataFrame([tuple(r.get(n) for n in names) for r in grids], SNAPSHOT_GRID_SCHEMA)
    f = spark.createDataFrame(listing, FEED_FILE_SCHEMA)
    return f, g


def test_backlog_reasons(frames):
    files, grids = frames
    got = {r["filename"]: r["reason"] for r in feed.backlog(files, grids).collect()}
    assert got == {name(0): "malformed", name(30): "malformed", name(40): "empty", name(50): "unlisted",
                   name(60): "no payload"}


def test_redeliveries_count_changed_cells(frames):
    _, grids = frames
    got = {r["filename"]: (r["deliveries"], r["changed_cells"]) for r in feed.redeliveries(grids).collect()}
    # ta 1.0 -> 1.5 and D1H 0.0 -> NaN change; NaN against NaN would not.
    assert got == {name(20): (2, 2), name(0): (2, None)}


def test_landing_takes_latest_well_formed_listed_deliveries(frames):
    files, grids = frames
    rows = feed.landed_rows(files, grids).collect()
    got = sorted((r["station"], r["datetime"], r["ta"], r["D1H"]) for r in rows)
    def at(m):
        return dt.datetime(2024, 4, 9, 8, m)

    assert got == [
        ("06260", at(10), 1.0, 0.0), ("06260", at(20), 1.5, None),
        ("06270", at(10), 2.0, 0.0), ("06270", at(20), 2.0, 0.0),
    ]


def test_daily_coverage_counts(frames):
    files, grids = frames
    rows = feed.daily_coverage(files, grids).collect()
    # The file named for minute 60 names no real time, so it is left out of the daily figures.
    assert [(r["network"], r["date"], r["listed"], r["delivered"], r["landable"]) for r in rows] == [
        ("R00", dt.date(2024, 4, 9), 5, 6, 2)
    ]
    assert abs(rows[0]["coverage"] - 2 / 144) < 1e-12

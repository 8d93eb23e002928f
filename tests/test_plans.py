"""Physical plans: pruning, pushdown, top-k, broadcast behind a size check, no Python in the hot path."""

import pytest

from stationlake.plans import feed, trips, weather
from stationlake.sources import tables
from tests.compare import plan_text
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return f"{data_root()}/sf0.01"


def _lines(df, key):
    return [line for line in plan_text(df).splitlines() if key in line]


def _read_columns(df):
    schema = _lines(df, "ReadSchema")[0].split("struct<", 1)[1].rstrip(">")
    return [field.split(":")[0] for field in schema.split(",")]


def test_rain_view_pushes_the_threshold_and_prunes_columns(spark, data_dir):
    df = weather.rainy_observations_by_station(spark, data_dir)
    pushed = " ".join(_lines(df, "PushedFilters"))
    assert "GreaterThanOrEqual(D1H,50.0)" in pushed
    assert sorted(_read_columns(df)) == ["D1H", "stationname"]


def test_sunlight_view_reads_three_columns(spark, data_dir):
    assert sorted(_read_columns(weather.max_daily_sunlight(spark, data_dir))) == ["Q24H", "datetime", "time"]


def test_month_count_pushes_time_bounds(spark, data_dir):
    pushed = " ".join(_lines(weather.lake_month_row_count(spark, data_dir), "PushedFilters"))
    assert "datetime" in pushed


def test_longest_trip_and_newest_file_are_top_k(spark, data_dir):
    assert "TakeOrderedAndProject" in plan_text(trips.longest_trip_day(spark, data_dir))
    assert "TakeOrderedAndProject" in plan_text(feed.newest_files(tables.feed_files(spark, data_dir), 3))
    assert "TakeOrderedAndProject" in plan_text(trips.top_zone_pairs(spark, data_dir))


def test_zone_lookup_is_broadcast(spark, data_dir):
    text = plan_text(trips.trips_by_zone_hour(spark, data_dir))
    assert "BroadcastHashJoin" in text and "CartesianProduct" not in text


def test_monthly_load_filter_reaches_the_scan(spark, data_dir):
    pushed = " ".join(_lines(trips.month_rows(tables.trip_records(spark, data_dir)), "PushedFilters"))
    assert "EqualTo(source_file,green_tripdata_2019-09.csv.gz)" in pushed


@pytest.mark.parametrize("job", [
    weather.station_daily_summary, weather.rolling_hour_temperature, weather.gap_filled_temperature,
    weather.rain_spells, feed.feed_lake_reconciliation, trips.daily_trip_kpis, trips.trip_file_profile,
    trips.zone_month_rollup,
], ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    text = plan_text(job(spark, data_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert marker not in text


def test_distinct_rows_partially_aggregate_before_the_shuffle(spark, data_dir):
    text = plan_text(weather.station_daily_summary(spark, data_dir))
    physical = text.split("\n\n")[0]
    # partial aggregate below each exchange: copies collapse map-side
    assert physical.count("HashAggregate") >= 4 and physical.count("Exchange") == 2


def _scan_count(df) -> int:
    import re

    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    return len(set(re.findall(r"Scan parquet\s*\((\d+)\)", final)))


@pytest.mark.parametrize("job", [
    weather.rain_spells, weather.rainy_station_days, trips.trip_file_profile, trips.trip_duplicate_report,
    trips.weekday_hour_profile, feed.snapshot_redeliveries,
], ids=lambda j: j.__name__)
def test_single_scan_jobs(spark, data_dir, job):
    assert _scan_count(job(spark, data_dir)) == 1


def test_partitioned_writes_rebalance(spark, data_dir):
    rows = trips.zone_enriched(trips.valid(spark, data_dir), trips.zones(spark, data_dir))
    text = plan_text(trips.rebalanced_by_date(rows))
    assert "REBALANCE_PARTITIONS_BY_COL" in text or "RebalancePartitions" in text

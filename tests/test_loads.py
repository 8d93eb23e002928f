"""Warehouse loads and lake upkeep compared with independent SQL run in DuckDB."""

import pytest

from stationlake.plans import loads, trips, trips_sql, weather, weather_sql
from stationlake.plans import loads_sql as sql
from stationlake.streaming import landing
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (loads.scheduled_hour_load, sql.SCHEDULED_HOUR_LOAD_SQL),
    (loads.weather_month_append, sql.WEATHER_MONTH_APPEND_SQL),
    (loads.lake_correction_merge, sql.LAKE_CORRECTION_MERGE_SQL),
    (landing.incremental_weather_load, sql.WEATHER_HISTORY_SQL),
    (weather.latest_station_values, weather_sql.LATEST_STATION_VALUES_SQL),
    (weather.neighbour_temperature_check, weather_sql.NEIGHBOUR_TEMPERATURE_CHECK_SQL),
    (trips.peak_trips_under_way, trips_sql.PEAK_TRIPS_UNDER_WAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, statement, folder):
    data_dir = f"{data_root()}/{folder}"
    want = duck_for(data_dir).execute(statement).fetchall()
    assert_same_rows(job(spark, data_dir).collect(), want)
    if job is loads.weather_month_append:
        assert job(spark, data_dir).count() == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_keeps_rows_and_lowers_file_counts(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    want = {d: (n, files) for d, n, files in duck_for(data_dir).execute(sql.LAKE_FILES_PER_DAY_SQL).fetchall()}
    got = loads.lake_compaction(spark, data_dir).collect()
    assert {r["date"]: (r["rows"], r["files_before"]) for r in got} == want
    assert all(1 <= r["files_after"] < max(r["files_before"], 2) for r in got)

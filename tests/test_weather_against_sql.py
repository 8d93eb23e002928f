"""Weather jobs compared with independent SQL run in DuckDB."""

import pytest

from stationlake.plans import weather
from stationlake.plans import weather_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (weather.rainy_observations_by_station, sql.RAINY_OBSERVATIONS_BY_STATION_SQL, False),
    (weather.rain_view_test_limit, sql.RAIN_VIEW_TEST_LIMIT_SQL, True),
    (weather.max_daily_sunlight, sql.MAX_DAILY_SUNLIGHT_SQL, True),
    (weather.station_iso_flags, sql.STATION_ISO_FLAGS_SQL, False),
    (weather.lake_month_row_count, sql.LAKE_MONTH_ROW_COUNT_SQL, False),
    (weather.station_daily_summary, sql.STATION_DAILY_SUMMARY_SQL, False),
    (weather.station_hourly_means, sql.STATION_HOURLY_MEANS_SQL, False),
    (weather.snapshot_completeness, sql.SNAPSHOT_COMPLETENESS_SQL, False),
    (weather.missing_station_snapshots, sql.MISSING_STATION_SNAPSHOTS_SQL, False),
    (weather.station_name_history, sql.STATION_NAME_HISTORY_SQL, False),
    (weather.rainy_station_days, sql.RAINY_STATION_DAYS_SQL, False),
    (weather.rain_spells, sql.RAIN_SPELLS_SQL, False),
    (weather.rolling_hour_temperature, sql.ROLLING_HOUR_TEMPERATURE_SQL, False),
    (weather.gap_filled_temperature, sql.GAP_FILLED_TEMPERATURE_SQL, False),
    (weather.temperature_anomalies, sql.TEMPERATURE_ANOMALIES_SQL, False),
    (weather.sunniest_stations_per_day, sql.SUNNIEST_STATIONS_PER_DAY_SQL, False),
    (weather.wind_rose, sql.WIND_ROSE_SQL, False),
    (weather.dewpoint_consistency_check, sql.DEWPOINT_CONSISTENCY_CHECK_SQL, False),
    (weather.measurement_range_check, sql.MEASUREMENT_RANGE_CHECK_SQL, False),
    (weather.nearest_station_pairs, sql.NEAREST_STATION_PAIRS_SQL, False),
    (weather.observation_null_profile, sql.OBSERVATION_NULL_PROFILE_SQL, False),
    (weather.station_gust_extremes, sql.STATION_GUST_EXTREMES_SQL, False),
    (weather.rainy_observations, sql.RAINY_OBSERVATIONS_SQL, False),
    (weather.station_flag_rows, sql.STATION_FLAG_ROWS_SQL, False),
    (weather.observation_row_count, sql.OBSERVATION_ROW_COUNT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, statement, ordered, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = job(spark, data_dir).collect()
    want = duck_for(data_dir).execute(statement).fetchall()
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_temperature_quantiles_within_rank_error(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = {r["station"]: r for r in weather.station_temperature_quantiles(spark, data_dir).collect()}
    con = duck_for(data_dir)
    counts = dict(con.execute(sql.STATION_TEMPERATURE_QUANTILES_COUNT_SQL).fetchall())
    assert set(got) == set(counts)
    values = con.execute(
        "SELECT station, list(ta ORDER BY ta) FROM (SELECT DISTINCT * FROM observations) "
        "WHERE ta IS NOT NULL AND NOT isnan(ta) GROUP BY 1"
    ).fetchall()
    for station, tas in values:
        row = got[station]
        assert row["values"] == counts[station] == len(tas)
        for q, v in ((0.5, row["ta_p50"]), (0.95, row["ta_p95"])):
            exact = q * len(tas)
            ranks = [i + 1 for i, x in enumerate(tas) if x == v]
            assert ranks, f"{v} is not a value of {station}"
            assert min(abs(r - exact) for r in ranks) <= max(1.0, 0.01 * len(tas))

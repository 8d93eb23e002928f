"""Trip jobs compared with independent SQL run in DuckDB."""

import pytest

from stationlake.plans import trips
from stationlake.plans import trips_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (trips.trips_typed_scan, sql.TRIPS_TYPED_SCAN_SQL),
    (trips.trip_validation_quarantine, sql.TRIP_VALIDATION_QUARANTINE_SQL),
    (trips.daily_trip_kpis, sql.DAILY_TRIP_KPIS_SQL),
    (trips.trips_by_zone_hour, sql.TRIPS_BY_ZONE_HOUR_SQL),
    (trips.top_zone_pairs, sql.TOP_ZONE_PAIRS_SQL),
    (trips.revenue_by_payment_type, sql.REVENUE_BY_PAYMENT_TYPE_SQL),
    (trips.tip_rate_by_borough, sql.TIP_RATE_BY_BOROUGH_SQL),
    (trips.zone_month_rollup, sql.ZONE_MONTH_ROLLUP_SQL),
    (trips.trip_speed_outliers, sql.TRIP_SPEED_OUTLIERS_SQL),
    (trips.trips_out_of_file_month, sql.TRIPS_OUT_OF_FILE_MONTH_SQL),
    (trips.trip_count_on_day, sql.TRIP_COUNT_ON_DAY_SQL),
    (trips.longest_trip_day, sql.LONGEST_TRIP_DAY_SQL),
    (trips.payment_type_labels, sql.PAYMENT_TYPE_LABELS_SQL),
    (trips.zone_lookup_load, sql.ZONE_LOOKUP_LOAD_SQL),
    (trips.top_pickup_zones_per_day, sql.TOP_PICKUP_ZONES_PER_DAY_SQL),
    (trips.weekday_hour_profile, sql.WEEKDAY_HOUR_PROFILE_SQL),
    (trips.trip_duplicate_report, sql.TRIP_DUPLICATE_REPORT_SQL),
    (trips.trip_file_profile, sql.TRIP_FILE_PROFILE_SQL),
    (trips.fare_linear_fit, sql.FARE_LINEAR_FIT_SQL),
    (trips.taxi_quarter_etl, sql.TAXI_QUARTER_ETL_SQL),
    (trips.cleaned_trips_parquet_publish, sql.CLEANED_TRIPS_PARQUET_PUBLISH_SQL),
    (trips.taxi_month_load, sql.TAXI_MONTH_LOAD_SQL),
    (trips.trips_database_replace, sql.TRIPS_DATABASE_REPLACE_SQL),
    (trips.trips_zone_enriched, sql.TRIPS_ZONE_ENRICHED_SQL),
    (trips.zone_flow_balance, sql.ZONE_FLOW_BALANCE_SQL),
    (trips.valid_trips_scan, sql.VALID_TRIPS_SQL),
    (trips.trips_picked_up_on_day, sql.TRIPS_ON_DAY_SQL),
    (trips.normalized_trips, sql.NORMALIZED_TRIPS_SQL),
    (trips.quarter_raw_rows, sql.QUARTER_RAW_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, statement, folder):
    data_dir = f"{data_root()}/{folder}"
    got = job(spark, data_dir).collect()
    want = duck_for(data_dir).execute(statement).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zone_pairs_within_five_percent(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    got = {r["pickup_date"]: r for r in trips.distinct_zone_pairs_per_day(spark, data_dir).collect()}
    want = {r[0]: r for r in duck_for(data_dir).execute(sql.EXACT_ZONE_PAIRS_PER_DAY_SQL).fetchall()}
    assert set(got) == set(want)
    for day, (_, n, pairs) in want.items():
        assert got[day]["trips"] == n
        assert abs(got[day]["zone_pairs"] - pairs) <= 0.05 * pairs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    got = {r["borough"]: r for r in trips.trip_duration_quantiles(spark, data_dir).collect()}
    con = duck_for(data_dir)
    lists = dict(con.execute(sql.TRIP_DURATIONS_BY_BOROUGH_SQL).fetchall())
    assert set(got) == set(lists)
    for borough, durations in lists.items():
        row = got[borough]
        assert row["trips"] == len(durations)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(durations) if x == v]
            assert ranks, f"{v} is not a duration of {borough}"
            assert min(abs(r - q * len(durations)) for r in ranks) <= max(1.0, 0.01 * len(durations))


def test_typed_and_quarantine_account_for_every_row(spark):
    data_dir = f"{data_root()}/odd"
    from stationlake.sources import tables

    total = tables.trip_records(spark, data_dir).count()
    assert trips.trips_typed_scan(spark, data_dir).count() + trips.trip_validation_quarantine(spark, data_dir).count() == total

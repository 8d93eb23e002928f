"""Feed jobs compared with independent SQL run in DuckDB."""

import pytest

from stationlake.plans import feed
from stationlake.plans import feed_sql as sql
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (feed.feed_file_manifest, sql.FEED_FILE_MANIFEST_SQL),
    (feed.feed_arrival_delay, sql.FEED_ARRIVAL_DELAY_SQL),
    (feed.feed_backlog, sql.FEED_BACKLOG_SQL),
    (feed.snapshot_redeliveries, sql.SNAPSHOT_REDELIVERIES_SQL),
    (feed.weather_feed_landing, sql.WEATHER_FEED_LANDING_SQL),
    (feed.feed_lake_reconciliation, sql.FEED_LAKE_RECONCILIATION_SQL),
    (feed.latest_feed_file, sql.LATEST_FEED_FILE_SQL),
    (feed.feed_daily_coverage, sql.FEED_DAILY_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, statement, folder):
    data_dir = f"{data_root()}/{folder}"
    got = job(spark, data_dir).collect()
    want = duck_for(data_dir).execute(statement).fetchall()
    assert_same_rows(got, want)

"""Where jobs write: the shared folder named by the session."""

from stationlake.session import ensure_checkpoint_dir, run_scoped_path, shared_dir
from stationlake.sinks.writers import table_location


def test_shared_folder_follows_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    assert ensure_checkpoint_dir(spark)
    first, second = run_scoped_path(spark, "x"), run_scoped_path(spark, "x")
    assert first != second and first.startswith(shared_dir(spark) + "/x/")
    assert table_location(spark, "trips.green_taxi") == f"{shared_dir(spark)}/stationlake/tables/trips.db/green_taxi"
    assert table_location(spark, "plain").endswith("/stationlake/tables/default.db/plain")

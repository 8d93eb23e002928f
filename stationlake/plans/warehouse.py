"""The weather warehouse table and the two published views over it.

Loading adds the observation time and its Europe/Amsterdam calendar columns
(``date``, ``hour``, ``minute``) to the lake rows. The views are stored SQL over
the table, so they always read its current contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.time import AMSTERDAM, local_date, local_hour, local_minute, obs_time
from stationlake.operators.rows import FP_HI, with_fingerprint

WAREHOUSE_TABLE = "weather_data"

# Rainy observations per station name: rain duration in the last hour of at least
# the threshold (minutes). NaN never qualifies; a null name forms its own group.
RAINY_OBSERVATIONS_VIEW_SQL = """
SELECT stationname, count(stationname) AS count_stationname
FROM {table}
WHERE D1H >= {threshold} AND NOT isnan(D1H)
GROUP BY stationname
"""

# Test mode of the rain view: a stable order before the row limit.
RAINY_OBSERVATIONS_TEST_SQL = """
SELECT stationname, count_stationname
FROM ({body})
ORDER BY stationname ASC NULLS LAST
LIMIT {limit}
"""

# Largest 24-hour sunlight per local date, newest date first.
MAX_DAILY_SUNLIGHT_VIEW_SQL = """
SELECT max(CASE WHEN isnan(Q24H) THEN NULL ELSE Q24H END) AS max_daily_sunlight, date
FROM {table}
GROUP BY date
ORDER BY date DESC NULLS LAST
"""


def warehouse_rows(observations: DataFrame, zone: str = AMSTERDAM) -> DataFrame:
    """Lake rows plus ``obs_time``, local ``date``, ``hour`` and ``minute``, and the row fingerprint.

    The fingerprint (``_fp_hi``, ``_fp_lo``) is computed once over the
    observation columns at load time; jobs that count exact repeats once then
    read it instead of every column.
    """
    t = obs_time()
    base = observations if FP_HI in observations.columns else with_fingerprint(observations)
    return base.withColumn("obs_time", t).withColumns(
        {
            "date": local_date("obs_time", zone),
            "hour": local_hour("obs_time", zone),
            "minute": local_minute("obs_time", zone),
        }
    )


def register_warehouse(spark: SparkSession, observations: DataFrame, name: str = WAREHOUSE_TABLE,
                       zone: str = AMSTERDAM) -> str:
    """Expose the warehouse rows under ``name`` as a temporary view and return the name."""
    warehouse_rows(observations, zone).createOrReplaceTempView(name)
    return name


def publish_rainy_view(spark: SparkSession, table: str = WAREHOUSE_TABLE,
                       view: str = "rainy_observations_by_station", threshold: float = 50,
                       test_run: bool = False, limit: int = 100, temporary: bool = True) -> str:
    """(Re)define the rain view over ``table``; ``test_run`` orders it and keeps ``limit`` rows."""
    body = RAINY_OBSERVATIONS_VIEW_SQL.format(table=table, threshold=threshold)
    if test_run:
        body = RAINY_OBSERVATIONS_TEST_SQL.format(body=body, limit=limit)
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {view} AS {body}")
    return view


def publish_sunlight_view(spark: SparkSession, table: str = WAREHOUSE_TABLE,
                          view: str = "max_daily_sunlight", test_run: bool = False, limit: int = 100,
                          temporary: bool = True) -> str:
    """(Re)define the sunlight view over ``table``; ``test_run`` keeps the newest ``limit`` dates."""
    body = MAX_DAILY_SUNLIGHT_VIEW_SQL.format(table=table)
    if test_run:
        body = f"{body}\nLIMIT {limit}"
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {view} AS {body}")
    return view


def daily_max_sunlight(observations: DataFrame, zone: str = AMSTERDAM) -> DataFrame:
    """DataFrame form of the sunlight view over raw observations."""
    rows = warehouse_rows(observations, zone)
    q = F.when(~F.isnan("Q24H"), F.col("Q24H"))
    return (
        rows.groupBy("date").agg(F.max(q).alias("max_daily_sunlight"))
        .select("max_daily_sunlight", "date")
        .orderBy(F.col("date").desc_nulls_last())
    )

"""Independent SQL statements (DuckDB dialect) of what the warehouse loads and the lake upkeep return."""

from stationlake.plans.feed_sql import LANDED
from stationlake.plans.weather_sql import _WAREHOUSE
from stationlake.sources.schemas import MEASURES

_MAIN = """station, wsi, stationname, lat, lon, height, "D1H", "Q24H", "R1H", ta, td, rh, dd, ff, fx, vv, time, datetime"""
_PRESENT = "CAST(" + " + ".join(
    f'CASE WHEN "{m}" IS NULL OR isnan("{m}") THEN 0 ELSE 1 END' for m in MEASURES) + " AS INTEGER) AS measures_present"
_HOUR = "obs_time >= TIMESTAMP '2024-04-01 22:00:00' AND obs_time < TIMESTAMP '2024-04-01 23:00:00'"
_MONTH = "obs_time >= TIMESTAMP '2024-04-01 00:00:00' AND obs_time < TIMESTAMP '2024-05-01 00:00:00'"
_OBS_TIME = "coalesce({0}.datetime, make_timestamp(CAST(trunc({0}.time / 1000) AS BIGINT)))"

WEATHER_HISTORY_SQL = f"WITH {_WAREHOUSE} SELECT {_MAIN}, date, hour, minute, {_PRESENT} FROM wh"

SCHEDULED_HOUR_LOAD_SQL = f"{WEATHER_HISTORY_SQL} WHERE {_HOUR}"

WEATHER_MONTH_APPEND_SQL = f"""
{WEATHER_HISTORY_SQL} WHERE {_HOUR}
UNION ALL SELECT {_MAIN}, date, hour, minute, {_PRESENT} FROM wh WHERE {_MONTH}
"""

LAKE_CORRECTION_MERGE_SQL = f"""
WITH {LANDED}
SELECT {_MAIN}, {_PRESENT} FROM landed
UNION ALL
SELECT {_MAIN}, {_PRESENT} FROM observations o WHERE NOT EXISTS (
  SELECT 1 FROM landed l WHERE l.station = o.station AND {_OBS_TIME.format("l")} = {_OBS_TIME.format("o")})
"""

#: Rows per UTC day and the files that one file per snapshot makes.
LAKE_FILES_PER_DAY_SQL = f"""
SELECT CAST(t AS DATE) AS date, count(*) AS rows, greatest(count(DISTINCT t), 1) AS files
FROM (SELECT {_OBS_TIME.format("o")} AS t FROM observations o) GROUP BY 1
"""

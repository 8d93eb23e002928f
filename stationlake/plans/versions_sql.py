"""Independent SQL statements (DuckDB dialect) of value versions and sensor alerts."""

from stationlake.plans.feed_sql import MALFORMED
from stationlake.sources.schemas import MEASURES

_NAMES = "[" + ", ".join(f"'{m}'" for m in MEASURES) + "]"

WEATHER_AS_KNOWN_AT_SQL = f"""
WITH ok AS (SELECT * FROM snapshot_grids WHERE NOT {MALFORMED}),
deliveries AS (
  SELECT filename, created, row_number() OVER (PARTITION BY filename ORDER BY created) AS turn
  FROM (SELECT DISTINCT filename, created FROM ok)
),
cells AS (
  SELECT filename, created, station[si] AS station, time[ti] AS time, {_NAMES}[mi] AS column_name,
         [{", ".join(f'"{m}"[si][ti]' for m in MEASURES)}][mi] AS value
  FROM ok, range(1, len(station) + 1) s(si), range(1, len(time) + 1) t(ti), range(1, {len(MEASURES) + 1}) m(mi)
),
held AS (
  SELECT filename, turn, station, time, column_name, max(value) AS value
  FROM cells JOIN deliveries USING (filename, created)
  WHERE value IS NOT NULL AND NOT isnan(value) AND station IS NOT NULL AND time IS NOT NULL GROUP BY ALL
),
firsts AS (
  SELECT h.* FROM held h LEFT JOIN held p ON p.turn = h.turn - 1 AND p.filename = h.filename
    AND p.station = h.station AND p.time = h.time AND p.column_name = h.column_name AND p.value = h.value
  WHERE p.turn IS NULL
),
lasts AS (
  SELECT h.* FROM held h LEFT JOIN held p ON p.turn = h.turn + 1 AND p.filename = h.filename
    AND p.station = h.station AND p.time = h.time AND p.column_name = h.column_name AND p.value = h.value
  WHERE p.turn IS NULL
),
spans AS (
  SELECT f.*, (SELECT min(l.turn) FROM lasts l WHERE l.turn >= f.turn AND l.filename = f.filename
    AND l.station = f.station AND l.time = f.time AND l.column_name = f.column_name) AS last_turn
  FROM firsts f
)
SELECT s.filename, s.station, s.time, s.column_name, s.value, a.created AS known_from, b.created AS known_to
FROM spans s JOIN deliveries a ON a.filename = s.filename AND a.turn = s.turn
LEFT JOIN deliveries b ON b.filename = s.filename AND b.turn = s.last_turn + 1
"""

DEAD_SENSOR_ALERTS_SQL = f"""
WITH long AS (
  SELECT station, coalesce(datetime, make_timestamp(time // 1000)) AS seen, {_NAMES}[i] AS column_name,
         [{", ".join(f'"{m}"' for m in MEASURES)}][i] AS value
  FROM observations, range(1, {len(MEASURES) + 1}) m(i)
),
reports AS (
  SELECT station, column_name, seen, bool_or(value IS NOT NULL AND NOT isnan(value)) AS present
  FROM long WHERE seen IS NOT NULL GROUP BY ALL
),
near AS (
  SELECT *, max(seen) FILTER (WHERE present) OVER past AS last_value_at, min(seen) FILTER (WHERE present) OVER future AS resumed_at
  FROM reports
  WINDOW past AS (PARTITION BY station, column_name ORDER BY seen ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         future AS (PARTITION BY station, column_name ORDER BY seen ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station, column_name, last_value_at, list_sort(list(seen))[2] AS alerted_at, resumed_at, count(*) AS missed_reports
FROM near WHERE NOT present AND last_value_at IS NOT NULL
GROUP BY station, column_name, last_value_at, resumed_at HAVING count(*) >= 2
"""

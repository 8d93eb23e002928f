"""Independent SQL statement (DuckDB dialect) of the temperature map."""

TEMPERATURE_MAP_SQL = """
WITH t AS (
  SELECT *, coalesce(datetime, make_timestamp(time // 1000)) AS obs_time FROM observations
  WHERE coalesce(datetime, make_timestamp(time // 1000)) IS NOT NULL
),
p AS (
  SELECT station, arg_min(lat, (-epoch_us(obs_time), lat, lon)) AS lat, arg_min(lon, (-epoch_us(obs_time), lat, lon)) AS lon
  FROM t WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) GROUP BY 1
),
grid AS (
  SELECT p.station, y, x, greatest(0.1, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(y / 10.0 - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(y / 10.0)) * pow(sin(radians(x / 10.0 - lon) / 2), 2))))) AS km
  FROM p, range(-900, 901) a(y), range(-1800, 1800) b(x) WHERE abs(y / 10.0 - lat) < 0.6 AND abs(x / 10.0 - lon) < 3
),
held AS (
  SELECT station, obs_time, max(ta) AS ta FROM t WHERE ta IS NOT NULL AND NOT isnan(ta) GROUP BY 1, 2
),
hourly AS (SELECT station, date_trunc('hour', obs_time) AS hour, avg(ta) AS ta FROM held GROUP BY 1, 2)
SELECT hour, CAST(y / 10.0 AS DECIMAL(3, 1)) AS lat, CAST(x / 10.0 AS DECIMAL(4, 1)) AS lon, count(*) AS stations,
       sum(ta / (km * km)) / sum(1 / (km * km)) AS ta
FROM hourly JOIN grid USING (station) WHERE km <= 50 GROUP BY 1, 2, 3
"""

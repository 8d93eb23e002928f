"""Independent SQL statements (DuckDB dialect) of what the weather jobs return.

Each constant restates one job over the raw ``observations`` table in plain SQL,
brute force, with no shared code with the Spark plans. The test suite runs them
in DuckDB and compares the rows with the Spark jobs.
"""

# Observation time and its Europe/Amsterdam wall-clock time, for every row.
_TIMED = """
o AS (
  SELECT *, coalesce(datetime, make_timestamp(CAST(trunc(time / 1000) AS BIGINT))) AS obs_time
  FROM observations
),
t AS (
  SELECT *, (obs_time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Amsterdam' AS lt
  FROM o WHERE obs_time IS NOT NULL
)"""

# Distinct rows with observation time and local time.
_DISTINCT_TIMED = """
d0 AS (SELECT DISTINCT * FROM observations),
d AS (
  SELECT *, (obs_time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Amsterdam' AS lt
  FROM (SELECT *, coalesce(datetime, make_timestamp(CAST(trunc(time / 1000) AS BIGINT))) AS obs_time FROM d0)
  WHERE obs_time IS NOT NULL
)"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


RAINY_OBSERVATIONS_BY_STATION_SQL = """
SELECT stationname, count(stationname) AS count_stationname
FROM observations WHERE D1H >= 50 AND NOT isnan(D1H)
GROUP BY stationname
"""

RAIN_VIEW_TEST_LIMIT_SQL = """
SELECT stationname, count(stationname) AS count_stationname
FROM observations WHERE D1H >= 50 AND NOT isnan(D1H)
GROUP BY stationname
ORDER BY stationname COLLATE "C" ASC NULLS LAST
LIMIT 100
"""

MAX_DAILY_SUNLIGHT_SQL = f"""
WITH o AS (
  SELECT *, coalesce(datetime, make_timestamp(CAST(trunc(time / 1000) AS BIGINT))) AS obs_time FROM observations
)
SELECT max({_nn('Q24H')}) AS max_daily_sunlight,
       CAST((obs_time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS date
FROM o GROUP BY 2 ORDER BY 2 DESC NULLS LAST
"""

STATION_ISO_FLAGS_SQL = """
SELECT DISTINCT stationname, station, iso_dataset IS NULL AS iso_dataset FROM observations
"""

LAKE_MONTH_ROW_COUNT_SQL = f"""
WITH {_TIMED}
SELECT count(*) AS row_count FROM t
WHERE obs_time >= TIMESTAMP '2024-04-01 00:00:00' AND obs_time < TIMESTAMP '2024-05-01 00:00:00'
"""

STATION_DAILY_SUMMARY_SQL = f"""
WITH {_DISTINCT_TIMED}
SELECT station, CAST(lt AS DATE) AS date, count(*) AS observations,
       min({_nn('ta')}) AS ta_min, max({_nn('ta')}) AS ta_max, avg({_nn('ta')}) AS ta_mean,
       max({_nn('fx')}) AS fx_max, max({_nn('Q24H')}) AS q24h_max,
       count(*) FILTER (WHERE D1H >= 50 AND NOT isnan(D1H)) AS rainy_observations
FROM d GROUP BY 1, 2
"""

STATION_HOURLY_MEANS_SQL = f"""
WITH {_DISTINCT_TIMED}
SELECT station, CAST(lt AS DATE) AS date, CAST(hour(lt) AS INTEGER) AS hour, count(*) AS observations,
       avg({_nn('ta')}) AS ta_mean, avg({_nn('ff')}) AS ff_mean, avg({_nn('rh')}) AS rh_mean
FROM d GROUP BY 1, 2, 3
"""

SNAPSHOT_COMPLETENESS_SQL = f"""
WITH {_TIMED},
s AS (SELECT station, CAST(lt AS DATE) AS date, count(DISTINCT obs_time) AS snapshots FROM t GROUP BY 1, 2),
n AS (SELECT CAST(lt AS DATE) AS date, count(DISTINCT obs_time) AS network_snapshots FROM t GROUP BY 1)
SELECT s.station, s.date, s.snapshots, n.network_snapshots,
       s.snapshots / n.network_snapshots AS completeness
FROM s JOIN n USING (date)
"""

MISSING_STATION_SNAPSHOTS_SQL = f"""
WITH {_TIMED},
net AS (SELECT DISTINCT obs_time FROM t),
span AS (SELECT station, min(obs_time) AS f, max(obs_time) AS l FROM t GROUP BY 1),
have AS (SELECT DISTINCT station, obs_time FROM t)
SELECT span.station, net.obs_time
FROM span JOIN net ON net.obs_time BETWEEN span.f AND span.l
WHERE NOT EXISTS (SELECT 1 FROM have WHERE have.station = span.station AND have.obs_time = net.obs_time)
"""

STATION_NAME_HISTORY_SQL = f"""
WITH {_TIMED},
named AS (SELECT * FROM t WHERE stationname IS NOT NULL),
h AS (
  SELECT station, stationname, min(obs_time) AS first_seen, max(obs_time) AS last_seen, count(*) AS rows
  FROM named GROUP BY 1, 2
),
cur AS (
  SELECT station, arg_max(stationname, (obs_time, stationname COLLATE "C")) AS current_name
  FROM named GROUP BY 1
)
SELECT h.*, h.stationname = cur.current_name AS is_current FROM h JOIN cur USING (station)
"""

RAINY_STATION_DAYS_SQL = f"""
WITH {_TIMED},
hourly AS (
  SELECT station, CAST(lt AS DATE) AS date, obs_time, coalesce(max({_nn('D1H')}), 0) AS d1h
  FROM t WHERE minute(lt) = 0 GROUP BY 1, 2, 3
),
wet AS (SELECT date, count(*) AS stations FROM (
  SELECT station, date FROM hourly GROUP BY 1, 2 HAVING sum(d1h) > 60) GROUP BY 1),
dates AS (SELECT DISTINCT CAST(lt AS DATE) AS date FROM t)
SELECT dates.date, coalesce(wet.stations, 0) AS stations FROM dates LEFT JOIN wet USING (date)
"""

RAIN_SPELLS_SQL = f"""
WITH {_TIMED},
r AS (
  SELECT station, obs_time, max(CASE WHEN D1H > 0 AND NOT isnan(D1H) THEN D1H END) AS d1h
  FROM t GROUP BY 1, 2
),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY station ORDER BY obs_time) AS grp FROM (
    SELECT *, CASE WHEN lag(CASE WHEN d1h IS NOT NULL THEN obs_time END) OVER (PARTITION BY station ORDER BY obs_time)
                        = obs_time - INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS brk
    FROM r)
  WHERE d1h IS NOT NULL
)
SELECT station, min(obs_time) AS spell_start, max(obs_time) AS spell_end, count(*) AS snapshots,
       max(d1h) AS max_d1h
FROM g GROUP BY station, grp
"""

ROLLING_HOUR_TEMPERATURE_SQL = f"""
WITH {_DISTINCT_TIMED},
k AS (SELECT DISTINCT station, obs_time FROM d)
SELECT k.station, k.obs_time,
       avg({_nn('d.ta')}) AS ta_mean_1h, count({_nn('d.ta')}) AS "values"
FROM k JOIN d ON d.station = k.station
  AND d.obs_time > k.obs_time - INTERVAL 60 MINUTE AND d.obs_time <= k.obs_time
GROUP BY 1, 2
"""

GAP_FILLED_TEMPERATURE_SQL = f"""
WITH {_TIMED},
net AS (SELECT DISTINCT obs_time FROM t),
span AS (SELECT station, min(obs_time) AS f, max(obs_time) AS l FROM t GROUP BY 1),
obs AS (SELECT station, obs_time, max({_nn('ta')}) AS observed_ta FROM t GROUP BY 1, 2),
grid AS (
  SELECT span.station, net.obs_time FROM span JOIN net ON net.obs_time BETWEEN span.f AND span.l
),
cells AS (
  SELECT grid.station, grid.obs_time, obs.observed_ta,
    (SELECT arg_max(p.observed_ta, p.obs_time) FROM obs p
      WHERE p.station = grid.station AND p.observed_ta IS NOT NULL
        AND p.obs_time < grid.obs_time AND p.obs_time >= grid.obs_time - INTERVAL 60 MINUTE) AS prior
  FROM grid LEFT JOIN obs USING (station, obs_time)
)
SELECT station, obs_time, observed_ta, coalesce(observed_ta, prior) AS ta,
       observed_ta IS NULL AND prior IS NOT NULL AS filled
FROM cells
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH {_DISTINCT_TIMED},
v AS (SELECT station, obs_time, CAST(lt AS DATE) AS date, ta FROM d WHERE ta IS NOT NULL AND NOT isnan(ta)),
s AS (SELECT station, date, count(*) AS n, avg(ta) AS day_mean, stddev_pop(ta) AS day_sd FROM v GROUP BY 1, 2)
SELECT v.station, v.obs_time, v.ta, s.day_mean, s.day_sd
FROM v JOIN s USING (station, date)
WHERE s.n >= 10 AND abs(v.ta - s.day_mean) > 3 * s.day_sd
"""

SUNNIEST_STATIONS_PER_DAY_SQL = f"""
WITH {_TIMED},
m AS (SELECT CAST(lt AS DATE) AS date, station, max({_nn('Q24H')}) AS max_q24h FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY max_q24h DESC, station) AS rank
      FROM m WHERE max_q24h IS NOT NULL)
SELECT date, CAST(rank AS INTEGER) AS rank, station, max_q24h FROM r WHERE rank <= 3
"""

WIND_ROSE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM observations),
w AS (
  SELECT station, {_nn('dd')} AS dd, {_nn('ff')} AS ff FROM d
),
b AS (
  SELECT station,
         CAST(floor((((dd + 15) % 360 + 360) % 360) / 30) AS INTEGER) AS sector,
         CAST(CASE WHEN ff < 2 THEN 0 WHEN ff < 5 THEN 1 WHEN ff < 10 THEN 2 ELSE 3 END AS INTEGER) AS speed_band
  FROM w WHERE dd IS NOT NULL AND ff IS NOT NULL
)
SELECT station, sector, speed_band, count(*) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM b GROUP BY 1, 2, 3
"""

DEWPOINT_CONSISTENCY_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM observations),
v AS (SELECT station, {_nn('ta')} AS ta, {_nn('td')} AS td FROM d)
SELECT station, count(*) FILTER (WHERE ta IS NOT NULL AND td IS NOT NULL) AS checked,
       count(*) FILTER (WHERE ta IS NOT NULL AND td IS NOT NULL AND td > ta) AS violations
FROM v GROUP BY 1
"""

MEASUREMENT_RANGE_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM observations),
u AS (
  SELECT station, 'rh' AS column_name, rh AS v, 0 AS lo, 100 AS hi FROM d
  UNION ALL SELECT station, 'dd', dd, 0, 360 FROM d
  UNION ALL SELECT station, 'ta', ta, -60, 60 FROM d
  UNION ALL SELECT station, 'ff', ff, 0, 75 FROM d
  UNION ALL SELECT station, 'D1H', D1H, 0, 60 FROM d
  UNION ALL SELECT station, 'Q24H', Q24H, 0, 5000 FROM d
  UNION ALL SELECT station, 'p0', p0, 850, 1100 FROM d
)
SELECT station, column_name, count(*) AS out_of_range
FROM u WHERE v IS NOT NULL AND NOT isnan(v) AND (v < lo OR v > hi)
GROUP BY 1, 2
"""

STATION_TEMPERATURE_QUANTILES_COUNT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM observations)
SELECT station, count(*) AS "values"
FROM d WHERE ta IS NOT NULL AND NOT isnan(ta) GROUP BY 1
"""

NEAREST_STATION_PAIRS_SQL = f"""
WITH {_TIMED},
p AS (
  SELECT station, arg_min(lat, (-epoch_us(obs_time), lat, lon)) AS lat,
         arg_min(lon, (-epoch_us(obs_time), lat, lon)) AS lon
  FROM t WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  GROUP BY 1
),
pairs AS (
  SELECT a.station, b.station AS nearest_station,
         2 * 6371.0 * asin(sqrt(least(1.0,
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM p a JOIN p b ON a.station <> b.station
)
SELECT station, arg_min(nearest_station, (distance_km, nearest_station)) AS nearest_station,
       min(distance_km) AS distance_km
FROM pairs GROUP BY 1
"""

OBSERVATION_NULL_PROFILE_SQL = None  # built from the measure list below


def _null_profile_sql() -> str:
    from stationlake.sources.schemas import MEASURES

    parts = [
        f"SELECT station, '{m}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{m}\" IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE isnan(\"{m}\")) AS nan_count FROM observations GROUP BY station"
        for m in MEASURES
    ]
    return "\nUNION ALL\n".join(parts)


OBSERVATION_NULL_PROFILE_SQL = _null_profile_sql()

RAINY_OBSERVATIONS_SQL = "SELECT * FROM observations WHERE D1H >= 50 AND NOT isnan(D1H)"

STATION_FLAG_ROWS_SQL = "SELECT stationname, station, iso_dataset IS NULL AS iso_dataset FROM observations"

OBSERVATION_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM observations"

# Warehouse rows: observations with the observation time and its local calendar columns.
_WAREHOUSE = """
wh AS (
  SELECT *, CAST(lt AS DATE) AS date, CAST(hour(lt) AS INTEGER) AS hour, CAST(minute(lt) AS INTEGER) AS minute
  FROM (
    SELECT *, (obs_time AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Amsterdam' AS lt
    FROM (SELECT *, coalesce(datetime, make_timestamp(CAST(trunc(time / 1000) AS BIGINT))) AS obs_time FROM observations)
  )
)"""

WAREHOUSE_OVERWRITE_SQL = f"WITH {_WAREHOUSE} SELECT * EXCLUDE (lt) FROM wh"

LAKE_MONTH_SCAN_SQL = """
SELECT * FROM observations
WHERE coalesce(datetime, make_timestamp(CAST(trunc(time / 1000) AS BIGINT)))
  BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-30 23:59:59.999999'
"""

WEATHER_BACKFILL_SQL = f"""
WITH {_WAREHOUSE},
landed AS (SELECT * EXCLUDE (lt) FROM wh),
touched AS (
  SELECT DISTINCT date FROM landed
  WHERE obs_time >= TIMESTAMP '2024-04-01 00:00:00' AND obs_time < TIMESTAMP '2024-05-01 00:00:00'
)
SELECT * FROM landed WHERE date IN (SELECT date FROM touched)
"""

STATION_GUST_EXTREMES_SQL = f"""
WITH {_DISTINCT_TIMED},
g AS (SELECT station, strftime(CAST(lt AS DATE), '%Y-%m') AS month, {_nn('fx')} AS fx, obs_time FROM d),
m AS (SELECT station, month, max(fx) AS fx_max, count(*) AS observations FROM g WHERE fx IS NOT NULL GROUP BY 1, 2)
SELECT m.station, m.month, m.fx_max,
       (SELECT min(obs_time) FROM g WHERE g.station = m.station AND g.month = m.month AND g.fx = m.fx_max) AS fx_max_time,
       m.observations
FROM m
"""


def _latest_station_values_sql() -> str:
    from stationlake.sources.schemas import MEASURES

    parts = [
        f"SELECT s.station, '{m}' AS column_name, max(p.v) AS value, any_value(p.obs_time) AS observed_at "
        f"FROM (SELECT DISTINCT station FROM t) s LEFT JOIN (SELECT station, obs_time, \"{m}\" AS v FROM t "
        f"WHERE \"{m}\" IS NOT NULL AND NOT isnan(\"{m}\") QUALIFY rank() OVER (PARTITION BY station ORDER BY obs_time DESC) = 1) p "
        "ON p.station IS NOT DISTINCT FROM s.station GROUP BY 1"
        for m in MEASURES
    ]
    return (f"WITH {_TIMED} SELECT *, date_diff('microsecond', observed_at, (SELECT max(obs_time) FROM t)) / 60000000.0 "
            "AS age_minutes FROM (" + "\nUNION ALL\n".join(parts) + ")")


LATEST_STATION_VALUES_SQL = _latest_station_values_sql()

NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH {_TIMED},
p AS (
  SELECT station, arg_min(lat, (-epoch_us(obs_time), lat, lon)) AS lat,
         arg_min(lon, (-epoch_us(obs_time), lat, lon)) AS lon
  FROM t WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  GROUP BY 1
),
near AS (
  SELECT a.station, b.station AS other FROM p a JOIN p b ON a.station <> b.station
  QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY
    asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), b.station) <= 3
),
v AS (
  SELECT station, obs_time, any_value(CAST(lt AS DATE)) AS date, max(ta) AS ta
  FROM t WHERE ta IS NOT NULL AND NOT isnan(ta) GROUP BY 1, 2
),
n AS (
  SELECT near.station, v.obs_time, avg(v.ta) AS ta FROM near JOIN v ON v.station = near.other GROUP BY 1, 2
)
SELECT v.station, v.date, count(*) AS compared, avg(v.ta) AS ta_mean, avg(n.ta) AS neighbour_ta_mean
FROM v JOIN n ON n.station = v.station AND n.obs_time = v.obs_time GROUP BY 1, 2
"""

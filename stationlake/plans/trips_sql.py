"""Independent SQL statements (DuckDB dialect) of what the trip jobs return.

The statements restate the jobs over the raw ``trip_records`` and
``taxi_zones`` tables with plain SQL; the test suite runs them in DuckDB and
compares the rows with the Spark jobs.
"""

from stationlake.sources.schemas import TRIP_COLUMNS, TRIP_TYPES

_INT = r"-?[0-9]+(\.0+)?"
_DEC = r"-?[0-9]+(\.[0-9]+)?"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _value(c: str) -> str:
    kind = TRIP_TYPES[c]
    q = f'"{c}"'
    if kind in ("tinyint", "smallint"):
        return (f"CASE WHEN regexp_full_match({q}, '{_INT}') "
                f"THEN TRY_CAST(regexp_extract({q}, '^(-?[0-9]+)', 1) AS {kind.upper()}) END")
    if kind == "double":
        return f"CASE WHEN regexp_full_match({q}, '{_DEC}') THEN TRY_CAST({q} AS DOUBLE) END"
    if kind == "timestamp_ntz":
        return f"CASE WHEN regexp_full_match({q}, '{_TS}') THEN try_strptime({q}, '%Y-%m-%d %H:%M:%S') END"
    return f"CASE WHEN {q} IN ('Y', 'N') THEN {q} END"


def _parsed_cte() -> str:
    values = ",\n    ".join(f'{_value(c)} AS "{c}"' for c in TRIP_COLUMNS)
    raws = ", ".join(f'"{c}" AS "raw_{c}"' for c in TRIP_COLUMNS)
    failure = " ".join(
        f'WHEN "raw_{c}" IS NOT NULL AND "{c}" IS NULL THEN \'{c}\'' for c in TRIP_COLUMNS
    )
    return f"""
parsed0 AS (
  SELECT source_file, {raws},
    {values}
  FROM trip_records
),
parsed1 AS (SELECT *, CASE {failure} END AS failed_column FROM parsed0),
typed AS (SELECT source_file, {", ".join(f'"{c}"' for c in TRIP_COLUMNS)} FROM parsed1 WHERE failed_column IS NULL),
valid AS (SELECT * FROM typed WHERE passenger_count > 0 AND trip_distance > 0)"""


PARSED = _parsed_cte()
_DURATION = "date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime)"

TRIPS_TYPED_SCAN_SQL = f"WITH {PARSED} SELECT * FROM typed"

TRIP_VALIDATION_QUARANTINE_SQL = f"""
WITH {PARSED}
SELECT source_file, {", ".join(f'"raw_{c}" AS "{c}"' for c in TRIP_COLUMNS)}, failed_column
FROM parsed1 WHERE failed_column IS NOT NULL
"""

DAILY_TRIP_KPIS_SQL = f"""
WITH {PARSED}
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(trip_distance) AS distance,
       sum(fare_amount) AS fare, sum(tip_amount) AS tips, sum(total_amount) AS total
FROM valid GROUP BY 1
"""

TRIPS_BY_ZONE_HOUR_SQL = f"""
WITH {PARSED}
SELECT v.PULocationID, z.Borough AS borough, z.Zone AS zone, CAST(hour(v.lpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips
FROM valid v LEFT JOIN taxi_zones z ON z.LocationID = v.PULocationID
GROUP BY 1, 2, 3, 4
"""

TOP_ZONE_PAIRS_SQL = f"""
WITH {PARSED},
c AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM valid GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, trips
FROM c ORDER BY rank LIMIT 20
"""

_LABEL = """CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
  WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' ELSE 'Unknown' END"""

REVENUE_BY_PAYMENT_TYPE_SQL = f"""
WITH {PARSED}
SELECT {_LABEL} AS payment_type_description, count(*) AS trips, sum(total_amount) AS revenue,
       sum(tip_amount) AS tips, sum(tip_amount) / count(tip_amount) AS avg_tip
FROM valid GROUP BY 1
"""

TIP_RATE_BY_BOROUGH_SQL = f"""
WITH {PARSED}
SELECT z.Borough AS borough, count(*) AS trips,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_rate
FROM valid v LEFT JOIN taxi_zones z ON z.LocationID = v.PULocationID
WHERE payment_type = 1 GROUP BY 1
"""

ZONE_MONTH_ROLLUP_SQL = f"""
WITH {PARSED},
b AS (
  SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, z.Borough AS borough, z.Zone AS zone,
         total_amount
  FROM valid v LEFT JOIN taxi_zones z ON z.LocationID = v.PULocationID
)
SELECT pickup_month, borough, zone, 0 AS level, count(*) AS trips, sum(total_amount) AS revenue FROM b GROUP BY 1, 2, 3
UNION ALL
SELECT pickup_month, borough, NULL, 1, count(*), sum(total_amount) FROM b GROUP BY 1, 2
UNION ALL
SELECT pickup_month, NULL, NULL, 2, count(*), sum(total_amount) FROM b GROUP BY 1
"""

TRIP_DURATION_COUNTS_SQL = f"""
WITH {PARSED}
SELECT z.Borough AS borough, count(*) AS trips
FROM valid v LEFT JOIN taxi_zones z ON z.LocationID = v.PULocationID
WHERE {_DURATION} >= 0 GROUP BY 1
"""

TRIP_DURATIONS_BY_BOROUGH_SQL = f"""
WITH {PARSED}
SELECT z.Borough AS borough, list(CAST({_DURATION} AS DOUBLE) ORDER BY {_DURATION}) AS durations
FROM valid v LEFT JOIN taxi_zones z ON z.LocationID = v.PULocationID
WHERE {_DURATION} >= 0 GROUP BY 1
"""

EXACT_ZONE_PAIRS_PER_DAY_SQL = f"""
WITH {PARSED}
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(DISTINCT (PULocationID, DOLocationID)) AS zone_pairs
FROM valid GROUP BY 1
"""

TRIP_SPEED_OUTLIERS_SQL = f"""
WITH {PARSED},
s AS (
  SELECT source_file, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         {_DURATION} AS duration_seconds,
         CASE WHEN {_DURATION} > 0 THEN trip_distance / ({_DURATION} / 3600.0) END AS speed_mph
  FROM typed
)
SELECT * FROM s WHERE trip_distance > 200 OR speed_mph > 80
"""

TRIPS_OUT_OF_FILE_MONTH_SQL = f"""
WITH {PARSED}
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE strftime(lpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1)) AS out_of_month_rows,
       min(lpep_pickup_datetime) AS min_pickup, max(lpep_pickup_datetime) AS max_pickup
FROM typed GROUP BY 1
"""

TRIP_COUNT_ON_DAY_SQL = f"""
WITH {PARSED}
SELECT count(*) AS trips FROM typed
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-09-18 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2019-09-19 00:00:00'
"""

LONGEST_TRIP_DAY_SQL = f"""
WITH {PARSED}
SELECT CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date, CAST({_DURATION} AS DOUBLE) AS duration_seconds
FROM typed ORDER BY {_DURATION} DESC, lpep_pickup_datetime ASC LIMIT 1
"""

PAYMENT_TYPE_LABELS_SQL = f"""
WITH {PARSED}
SELECT payment_type, {_LABEL} AS payment_type_description, count(*) AS trips FROM typed GROUP BY 1
"""

ZONE_LOOKUP_LOAD_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

TOP_PICKUP_ZONES_PER_DAY_SQL = f"""
WITH {PARSED},
c AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips FROM valid GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, PULocationID) AS rank FROM c)
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, PULocationID, trips FROM r WHERE rank <= 5
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {PARSED},
d AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS d, CAST(hour(lpep_pickup_datetime) AS INTEGER) AS pickup_hour FROM valid),
w AS (SELECT CAST(isodow(d) AS INTEGER) AS weekday, d, pickup_hour FROM d),
c AS (SELECT weekday, pickup_hour, count(*) AS trips FROM w GROUP BY 1, 2),
n AS (SELECT weekday, count(DISTINCT d) AS days FROM w GROUP BY 1)
SELECT c.weekday, c.pickup_hour, c.trips, n.days, c.trips / n.days AS avg_trips FROM c JOIN n USING (weekday)
"""

TRIP_DUPLICATE_REPORT_SQL = f"""
WITH g AS (SELECT source_file, {", ".join(f'"{c}"' for c in TRIP_COLUMNS)}, count(*) AS n
           FROM trip_records GROUP BY ALL)
SELECT source_file, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM g GROUP BY 1
"""

TRIP_FILE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_file, '{c}' AS column_name, count(*) AS row_count,
       count(*) - count("{c}") AS null_count, count(DISTINCT "{c}") AS distinct_values
FROM trip_records GROUP BY 1"""
    for c in TRIP_COLUMNS
)

FARE_LINEAR_FIT_SQL = f"""
WITH {PARSED},
f AS (
  SELECT fare_amount AS y, trip_distance AS x1, {_DURATION} / 60.0 AS x2
  FROM valid WHERE fare_amount > 0 AND {_DURATION} BETWEEN 1 AND 10800
),
s AS (
  SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
         var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12,
         covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, var_pop(y) AS syy
  FROM f
),
b AS (
  SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
            (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2
  FROM s
)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS per_mile, b2 AS per_minute, n AS rows_used,
       1 - (syy - (b1 * s1y + b2 * s2y)) / syy AS r2
FROM b
"""

_LOWER = ", ".join(f'"{c}" AS "{c.lower()}"' for c in TRIP_COLUMNS)

TAXI_QUARTER_ETL_SQL = f"""
WITH {PARSED}
SELECT {_LOWER}, CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM valid WHERE source_file IN ('green_tripdata_2020-10.csv.gz', 'green_tripdata_2020-11.csv.gz',
                                 'green_tripdata_2020-12.csv.gz')
"""

CLEANED_TRIPS_PARQUET_PUBLISH_SQL = TAXI_QUARTER_ETL_SQL

TAXI_MONTH_LOAD_SQL = f"""
WITH {PARSED}
SELECT {_LOWER} FROM typed WHERE source_file = 'green_tripdata_2019-09.csv.gz'
"""

TRIPS_DATABASE_REPLACE_SQL = TAXI_MONTH_LOAD_SQL

TRIPS_ZONE_ENRICHED_SQL = f"""
WITH {PARSED}
SELECT {", ".join(f'v."{c}" AS "{c.lower()}"' for c in TRIP_COLUMNS)},
       CAST(v.lpep_pickup_datetime AS DATE) AS lpep_pickup_date,
       pu.Borough AS pu_borough, pu.Zone AS pu_zone, pu.service_zone AS pu_service_zone,
       dz.Borough AS do_borough, dz.Zone AS do_zone, dz.service_zone AS do_service_zone
FROM valid v
LEFT JOIN taxi_zones pu ON pu.LocationID = v.PULocationID
LEFT JOIN taxi_zones dz ON dz.LocationID = v.DOLocationID
"""

TRIP_DAILY_COUNTS_SQL = f"""
WITH {PARSED}
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM valid GROUP BY 1
"""

VALID_TRIPS_SQL = f"WITH {PARSED} SELECT * FROM valid"

TRIPS_ON_DAY_SQL = f"""
WITH {PARSED}
SELECT * FROM typed
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-09-18 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2019-09-19 00:00:00'
"""

NORMALIZED_TRIPS_SQL = f"WITH {PARSED} SELECT source_file, {_LOWER} FROM typed"

QUARTER_RAW_ROWS_SQL = """
SELECT * FROM trip_records
WHERE source_file IN ('green_tripdata_2020-10.csv.gz', 'green_tripdata_2020-11.csv.gz', 'green_tripdata_2020-12.csv.gz')
"""

ZONE_FLOW_BALANCE_SQL = f"""
WITH {PARSED},
ends AS (
  SELECT PULocationID AS zone_id, CAST(lpep_pickup_datetime AS DATE) AS trip_date, 1 AS p, 0 AS o FROM valid
  UNION ALL
  SELECT DOLocationID, CAST(lpep_dropoff_datetime AS DATE), 0, 1 FROM valid
)
SELECT zone_id, trip_date, sum(p) AS pickups, sum(o) AS dropoffs, sum(o) - sum(p) AS net_inflow
FROM ends GROUP BY 1, 2
"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH {PARSED},
r AS (
  SELECT z."Borough" AS borough, v.lpep_pickup_datetime AS a, v.lpep_dropoff_datetime AS b
  FROM valid v LEFT JOIN taxi_zones z ON z."LocationID" = v."PULocationID"
  WHERE v.lpep_dropoff_datetime > v.lpep_pickup_datetime
),
days AS (SELECT DISTINCT borough, CAST(a AS DATE) AS date FROM r),
-- The number under way only grows at a pickup, so the peak is at one or at midnight.
moments AS (
  SELECT borough, date, CAST(date AS TIMESTAMP) AS t FROM days
  UNION SELECT borough, CAST(a AS DATE), a FROM r
),
counts AS (
  SELECT m.borough, m.date, m.t, count(r.a) AS n
  FROM moments m LEFT JOIN r ON r.borough IS NOT DISTINCT FROM m.borough AND r.a <= m.t AND r.b > m.t
  GROUP BY 1, 2, 3
)
SELECT borough, date, max(n) AS peak_trips, arg_max(t, (n, -epoch_us(t))) AS peak_at FROM counts GROUP BY 1, 2
"""

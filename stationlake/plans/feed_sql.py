"""Independent SQL statements (DuckDB dialect) of what the feed jobs return."""

from stationlake.sources.schemas import MEASURES, OBSERVATION_SCHEMA

_STATION_LISTS = ("wsi", "stationname", "lat", "lon", "height")


def _malformed(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    checks = [f"coalesce(len({p}\"{c}\") <> len({p}station), false)" for c in _STATION_LISTS]
    checks += [
        f"coalesce(len({p}\"{m}\") <> len({p}station) OR "
        f"list_bool_or(list_transform({p}\"{m}\", lambda x: coalesce(len(x), -1) <> len({p}time))), false)"
        for m in MEASURES
    ]
    return "(" + " OR ".join(checks) + ")"


MALFORMED = _malformed()

_FILE_TIME = """CASE WHEN regexp_full_match(tok, '[0-9]{12}')
  THEN try_strptime(tok, '%Y%m%d%H%M') END"""

FEED_FILE_MANIFEST_SQL = f"""
WITH m AS (SELECT *, split_part(split_part(filename, '_', -1), '.', 1) AS tok FROM feed_files),
t AS (SELECT *, {_FILE_TIME} AS file_time FROM m)
SELECT filename, size, created, last_modified, tok AS token, file_time,
       strftime(file_time, '%Y/%m/%d/%H/%M') AS lake_key
FROM t
"""

FEED_ARRIVAL_DELAY_SQL = f"""
WITH m AS (SELECT *, split_part(split_part(filename, '_', -1), '.', 1) AS tok FROM feed_files),
t AS (SELECT *, {_FILE_TIME} AS file_time FROM m),
d AS (SELECT file_time, date_diff('microsecond', file_time, created) / 60000000.0 AS delay FROM t WHERE file_time IS NOT NULL)
SELECT CAST(hour(file_time) AS INTEGER) AS file_hour, count(*) AS files,
       count(*) FILTER (WHERE delay > 60) AS late_files, avg(delay) AS avg_delay_minutes,
       max(delay) AS max_delay_minutes
FROM d GROUP BY 1
"""

FEED_BACKLOG_SQL = f"""
WITH g AS (SELECT filename, created, {MALFORMED} AS bad FROM snapshot_grids),
latest AS (SELECT filename, arg_max(bad, created) AS bad FROM g GROUP BY 1),
j AS (SELECT coalesce(f.filename, l.filename) AS filename, f.filename IS NOT NULL AS listed, f.size,
             l.filename IS NOT NULL AS delivered, l.bad
      FROM feed_files f FULL JOIN latest l ON f.filename = l.filename)
SELECT filename, CASE WHEN NOT listed THEN 'unlisted'
                      WHEN NOT delivered THEN 'no payload'
                      WHEN bad THEN 'malformed'
                      WHEN size = 0 THEN 'empty' END AS reason
FROM j WHERE (listed AND NOT delivered) OR bad OR (listed AND size = 0) OR NOT listed
"""


def _cell_columns(prefix: str) -> str:
    return ", ".join(f"\"{m}\"[si][ti] AS {prefix}{i}" for i, m in enumerate(MEASURES))


SNAPSHOT_REDELIVERIES_SQL = f"""
WITH c AS (
  SELECT filename, count(*) AS deliveries, min(created) AS first_created, max(created) AS last_created
  FROM snapshot_grids GROUP BY 1 HAVING count(*) >= 2
),
e AS (
  SELECT g.*, {_malformed('g')} AS bad, c.first_created, c.last_created
  FROM snapshot_grids g JOIN c USING (filename)
  WHERE g.created = c.first_created OR g.created = c.last_created
),
cells AS (
  SELECT filename, created = first_created AS is_first, created = last_created AS is_last,
         station[si] AS st, time[ti] AS tm, {_cell_columns('v')}
  FROM e, range(1, len(station) + 1) s(si), range(1, len(time) + 1) t(ti)
),
pairs AS (
  SELECT a.filename, {" + ".join(f"CASE WHEN a.v{i} IS NOT NULL AND b.v{i} IS NOT NULL AND NOT (a.v{i} = b.v{i} OR (isnan(a.v{i}) AND isnan(b.v{i}))) THEN 1 ELSE 0 END" for i in range(len(MEASURES)))} AS changed
  FROM cells a JOIN cells b ON a.filename = b.filename AND a.st = b.st AND a.tm = b.tm
  WHERE a.is_first AND b.is_last
),
bad AS (SELECT filename, bool_or(bad) AS bad FROM e GROUP BY 1),
ch AS (SELECT filename, sum(changed) AS changed FROM pairs GROUP BY 1)
SELECT c.filename, c.deliveries, c.first_created, c.last_created,
       CASE WHEN bad.bad THEN NULL ELSE CAST(coalesce(ch.changed, 0) AS BIGINT) END AS changed_cells
FROM c LEFT JOIN bad USING (filename) LEFT JOIN ch USING (filename)
"""


def _landed_select() -> str:
    cols = []
    for f in OBSERVATION_SCHEMA.fields:
        n = f.name
        if n in _STATION_LISTS or n == "station":
            cols.append(f"\"{n}\"[si] AS \"{n}\"")
        elif n in MEASURES:
            cols.append(f"CASE WHEN isnan(\"{n}\"[si][ti]) THEN NULL ELSE \"{n}\"[si][ti] END AS \"{n}\"")
        elif n == "iso_dataset":
            cols.append("iso_dataset")
        elif n == "time":
            cols.append("time[ti] AS time")
        elif n == "datetime":
            cols.append(
                "CASE WHEN regexp_full_match(split_part(split_part(filename, '_', -1), '.', 1), '[0-9]{12}') "
                "THEN try_strptime(split_part(split_part(filename, '_', -1), '.', 1), '%Y%m%d%H%M') END AS datetime"
            )
        else:
            cols.append(f"CAST(NULL AS BLOB) AS \"{n}\"")
    return ",\n  ".join(cols)


LANDED = f"""
latest AS (
  SELECT g.* FROM snapshot_grids g
  JOIN (SELECT filename, max(created) AS c FROM snapshot_grids GROUP BY 1) m
    ON g.filename = m.filename AND g.created = m.c
),
ok AS (
  SELECT * FROM latest
  WHERE filename IN (SELECT filename FROM feed_files WHERE size > 0) AND NOT {MALFORMED}
),
landed AS (
  SELECT {_landed_select()}
  FROM ok, range(1, len(station) + 1) s(si), range(1, len(time) + 1) t(ti)
)"""

WEATHER_FEED_LANDING_SQL = f"WITH {LANDED} SELECT * FROM landed"

FEED_LAKE_RECONCILIATION_SQL = f"""
WITH {LANDED},
held AS (SELECT DISTINCT * FROM observations)
SELECT l.station, l.datetime,
  CAST({" + ".join(f"CASE WHEN (CASE WHEN isnan(l.\"{m}\") THEN NULL ELSE l.\"{m}\" END) IS NOT DISTINCT FROM (CASE WHEN isnan(h.\"{m}\") THEN NULL ELSE h.\"{m}\" END) THEN 0 ELSE 1 END" for m in MEASURES)} AS INTEGER) AS differing_measures
FROM landed l JOIN held h ON l.station = h.station AND l.datetime = h.datetime
WHERE l.datetime IS NOT NULL
"""

WEATHER_FEED_LAKE_SQL = f"WITH {LANDED} SELECT * FROM landed"

LATEST_FEED_FILE_SQL = f"""
WITH m AS (SELECT *, split_part(split_part(filename, '_', -1), '.', 1) AS tok FROM feed_files),
t AS (SELECT *, {_FILE_TIME} AS file_time FROM m)
SELECT filename, size, created, last_modified, tok AS token, file_time,
       strftime(file_time, '%Y/%m/%d/%H/%M') AS lake_key
FROM t ORDER BY created DESC, filename DESC LIMIT 1
"""

INCREMENTAL_LOAD_SQL = f"""
WITH {LANDED},
l AS (SELECT *, datetime AS obs_time, (datetime AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Amsterdam' AS lt
      FROM landed WHERE datetime IS NOT NULL)
SELECT * EXCLUDE (lt), CAST(lt AS DATE) AS date, CAST(hour(lt) AS INTEGER) AS hour,
       CAST(minute(lt) AS INTEGER) AS minute
FROM l
"""


def _all_cells_select() -> str:
    return _landed_select()


GRID_TO_ROWS_SQL = f"""
SELECT {_all_cells_select()}
FROM snapshot_grids, range(1, len(station) + 1) s(si), range(1, len(time) + 1) t(ti)
"""

FEED_DAILY_COVERAGE_SQL = f"""
WITH {LANDED.replace("landed AS", "landed_rows AS")},
names AS (SELECT filename FROM feed_files UNION SELECT filename FROM snapshot_grids),
t AS (
  SELECT filename, {_FILE_TIME.replace("tok", "split_part(split_part(filename, '_', -1), '.', 1)")} AS file_time
  FROM names
),
f AS (
  SELECT t.filename, t.file_time,
         t.filename IN (SELECT filename FROM feed_files) AS listed,
         t.filename IN (SELECT filename FROM snapshot_grids) AS delivered,
         t.filename IN (SELECT filename FROM ok) AS landable
  FROM t WHERE t.file_time IS NOT NULL
)
SELECT regexp_extract(filename, '_(R[0-9]+)_', 1) AS network, CAST(file_time AS DATE) AS date,
       count(*) FILTER (WHERE listed) AS listed, count(*) FILTER (WHERE delivered) AS delivered,
       count(*) FILTER (WHERE landable) AS landable, count(*) FILTER (WHERE landable) / 144.0 AS coverage
FROM f GROUP BY 1, 2
"""

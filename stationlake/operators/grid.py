"""Snapshot grids: labelled arrays (station axis x time axis) flattened to rows.

A delivered feed file is one row whose per-station columns are arrays over the
station axis and whose measures are arrays ``[station][time]``. Flattening uses
``posexplode`` over both axes and reads each measure with ``try_element_at``,
so all of it stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.sources.schemas import MEASURES, STATION_COLUMNS


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def malformed(df: DataFrame, measures: Sequence[str] = MEASURES,
              station_columns: Sequence[str] = STATION_COLUMNS) -> Column:
    """True when a variable's outer length differs from the station axis or an inner length from the time axis.

    A variable that is null as a whole is absent, not malformed. The check is
    written as one SQL expression: for wide grids that is far cheaper to build
    than one column object per variable.
    """
    checks = []
    for name in station_columns:
        if name in df.columns:
            q = _quoted(name)
            checks.append(f"coalesce({q} IS NOT NULL AND size({q}) != size(station), false)")
    for name in measures:
        if name in df.columns:
            q = _quoted(name)
            checks.append(
                f"coalesce({q} IS NOT NULL AND (size({q}) != size(station) OR "
                f"exists({q}, x -> coalesce(size(x), -1) != size(time))), false)"
            )
    return F.expr(" OR ".join(checks) if checks else "false")


def grid_cells(df: DataFrame, carry: Sequence[str] = ("filename", "created"),
               measures: Sequence[str] = MEASURES,
               station_columns: Sequence[str] = STATION_COLUMNS,
               nan_as_null: bool = True) -> DataFrame:
    """One row per (file, station index, time index) with the station's columns and every measure.

    The station axis, the per-station columns and the measures' outer lists are
    zipped first, so each exploded station row carries only its own values (a
    file's full arrays are never copied once per station). ``station`` and
    ``time`` become scalars; measures missing at an index become null, and NaN
    becomes null when ``nan_as_null``.
    """
    present_station_cols = [c for c in station_columns if c in df.columns]
    present_measures = [m for m in measures if m in df.columns]
    extra = [c for c in ("iso_dataset",) if c in df.columns and c not in carry]
    types = dict(df.dtypes)
    listed = [*present_station_cols, *present_measures]
    # arrays_zip gives null when any input is null; an absent variable becomes an empty list instead.
    filled = df.selectExpr(
        *[_quoted(c) for c in (*carry, *extra)], "station", "time",
        *[f"coalesce({_quoted(c)}, CAST(array() AS {types[c]})) AS {_quoted(c)}" for c in listed],
    )
    zipped = F.expr("arrays_zip(station, " + ", ".join(_quoted(c) for c in listed) + ")")
    stations = filled.select(
        *carry, *extra, F.col("time").alias("_times"), F.size("station").alias("_n_station"),
        F.posexplode(zipped).alias("_si", "_s"),
    )
    cells = stations.select("*", F.posexplode("_times").alias("_ti", "_time_value"))
    cell_sql = []
    for m in measures:
        if m in present_measures:
            value = f"try_element_at(_s.{_quoted(m)}, _ti + 1)"
            cell_sql.append(f"CASE WHEN isnan({value}) THEN NULL ELSE {value} END" if nan_as_null else value)
        else:
            cell_sql.append("CAST(NULL AS DOUBLE)")
    station_sql = [f"_s.{_quoted(c)} AS {_quoted(c)}" for c in present_station_cols]
    keep = [_quoted(c) for c in (*carry, *extra)]
    return cells.where(F.col("_si") < F.col("_n_station")).selectExpr(
        *keep, "_si", "_ti", "_s.station AS station", "_time_value AS time", *station_sql,
        *[f"{sql} AS {_quoted(m)}" for sql, m in zip(cell_sql, measures)],
    )

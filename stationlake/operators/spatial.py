"""Exact nearest-neighbour search on the sphere without comparing all pairs.

Points are placed in latitude/longitude cells. Each round, every unresolved
point compares itself only with the points in the cells within ``r`` rings of
its own cell. Its candidates are certain once the farthest of them is nearer than a
lower bound on the distance to any point outside those rings; unresolved points retry with the
ring radius doubled until the rings cover the globe, where the search is
exhaustive. Dense regions resolve in the first round; only isolated points
widen their search.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.ranking import top_k_per_group
from stationlake.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine great-circle distance in kilometres."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cells(points: DataFrame, cell_deg: float, n_rows: int, n_cols: int) -> DataFrame:
    row = F.least(F.greatest(F.floor((F.col("lat") + 90) / cell_deg), F.lit(0)), F.lit(n_rows - 1))
    col = F.pmod(F.floor((F.col("lon") + 180) / cell_deg), F.lit(n_cols))
    return points.withColumn("_cr", row.cast("int")).withColumn("_cc", col.cast("int"))


def _outside_bound_km(r: int, cell_deg: float, n_rows: int, n_cols: int, radius_km: float) -> Column:
    """Lower bound on the distance from a point to anything outside its ``r`` rings."""
    inf = F.lit(float("inf"))
    lat, lon = F.col("lat"), F.col("lon")
    south_edge = (F.col("_cr") - r) * cell_deg - 90
    north_edge = (F.col("_cr") + r + 1) * cell_deg - 90
    to_south = F.when(F.col("_cr") - r <= 0, inf).otherwise(lat - south_edge)
    to_north = F.when(F.col("_cr") + r + 1 >= n_rows, inf).otherwise(north_edge - lat)
    lat_bound = F.radians(F.least(to_south, to_north)) * radius_km
    if 2 * r + 1 >= n_cols:
        lon_bound = inf
    else:
        west_edge = (F.col("_cc") - r) * cell_deg - 180
        east_edge = (F.col("_cc") + r + 1) * cell_deg - 180
        lon_pos = F.col("_cc") * cell_deg - 180 + (F.pmod(lon + 180, F.lit(cell_deg)))
        gap = F.least(F.least(lon_pos - west_edge, east_edge - lon_pos), F.lit(90.0))
        lon_bound = F.asin(F.sin(F.radians(gap)) * F.cos(F.radians(lat))) * radius_km
    return F.least(lat_bound, lon_bound)


def nearest_neighbours(points: DataFrame, cell_deg: float = 1.0,
                       radius_km: float = EARTH_RADIUS_KM, k: int = 1) -> DataFrame:
    """For each ``(id, lat, lon)`` point: its ``k`` nearest other points (fewer if fewer exist) and their distances.

    Ties go to the smaller id. Points with no other point are left out. Returns
    ``id, nearest_id, distance_km``.
    """
    n_rows = int(math.ceil(180 / cell_deg))
    n_cols = int(math.ceil(360 / cell_deg))
    ensure_checkpoint_dir(points.sparkSession)
    # Each round's results are checkpointed so the plan does not grow with the rounds.
    cells = _cells(points.select("id", "lat", "lon"), cell_deg, n_rows, n_cols).checkpoint()
    others = cells.select(
        F.col("id").alias("_oid"), F.col("lat").alias("_olat"), F.col("lon").alias("_olon"),
        F.col("_cr").alias("_ocr"), F.col("_cc").alias("_occ"),
    )
    pending = cells
    found: list[DataFrame] = []
    r = 1
    while True:
        covers_all = (2 * r + 1 >= n_cols) and (r >= n_rows)
        rows_off = F.sequence(F.lit(-r), F.lit(r))
        if 2 * r + 1 >= n_cols:
            col_targets = F.sequence(F.lit(0), F.lit(n_cols - 1))
        else:
            col_targets = F.transform(F.sequence(F.lit(-r), F.lit(r)), lambda d: F.pmod(F.col("_cc") + d, F.lit(n_cols)))
        probes = (
            pending.withColumn("_pr", F.explode(F.transform(rows_off, lambda d: F.col("_cr") + d)))
            .where((F.col("_pr") >= 0) & (F.col("_pr") < n_rows))
            .withColumn("_pc", F.explode(col_targets))
        )
        candidates = probes.join(
            others, (F.col("_pr") == F.col("_ocr")) & (F.col("_pc") == F.col("_occ"))
        ).where(F.col("_oid") != F.col("id"))
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("_olat"), F.col("_olon"), radius_km)
        best = top_k_per_group(
            candidates.select("id", "lat", "lon", "_cr", "_cc", F.col("_oid").alias("nearest_id"), distance.alias("distance_km")),
            ["id"], [F.col("distance_km").asc(), F.col("nearest_id").asc()], k,
        )
        bound = F.lit(float("inf")) if covers_all else _outside_bound_km(r, cell_deg, n_rows, n_cols, radius_km)
        whole = Window.partitionBy("id")
        certain = (F.max("distance_km").over(whole) < bound) & ((F.count("*").over(whole) == k) | F.lit(covers_all))
        settled = best.withColumn("_certain", certain).where("_certain").select(
            "id", "nearest_id", "distance_km").checkpoint()
        found.append(settled)
        if covers_all:
            break
        pending = pending.join(settled.select("id"), "id", "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            break
        r *= 2
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result

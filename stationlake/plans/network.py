"""Jobs over the station network as a whole.

* :func:`sensor_offsets` -- every station's constant temperature offset against all others at once.
* :func:`station_change_points` -- dates on which a station's thermometer moved to another level.
* :func:`temperature_map` -- hourly temperatures interpolated to a regular grid.
* :func:`seasonal_temperature` -- trend, daily cycle and remainder of each station's temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators.lookup import lookup_join
from stationlake.operators.segments import best_segments
from stationlake.operators.spatial import EARTH_RADIUS_KM, great_circle_km
from stationlake.plans.weather import measure, neighbour_check, station_positions, timed
from stationlake.session import ensure_checkpoint_dir
from stationlake.sources import tables

GRID_STEPS = 10
REACH_KM = 50.0
NEAREST_KM = 0.1
PENALTY = 3.0


def station_temperatures(observations: DataFrame) -> DataFrame:
    """``(station, obs_time, ta)``: each station's largest temperature at every time it has one."""
    return timed(observations).groupBy("station", "obs_time").agg(F.max(measure("ta")).alias("ta")).where("ta IS NOT NULL")


# --- offsets -----------------------------------------------------------------------------------


def network_pass(together: DataFrame, stations: int, values: np.ndarray | None) -> np.ndarray:
    """What remains of each station's values after every time's mean is taken off, summed per station.

    ``together`` holds per time the stations' numbers and temperatures in turn. ``values`` stand in
    for the temperatures if given. Tasks add up their own sums, so one number per station leaves each.
    """

    def centred(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(stations)
        for batch in batches:
            held = np.concatenate([np.asarray(r) for r in batch["held"]])
            number, own = held[::2].astype(np.int64), held[1::2] if values is None else values[held[::2].astype(np.int64)]
            size = batch["held"].map(len).to_numpy() // 2
            mean = np.add.reduceat(own, np.cumsum(size) - size) / size
            sums += np.bincount(number, own - np.repeat(mean, size), stations)
        yield pd.DataFrame({"number": np.flatnonzero(sums), "rest": sums[sums != 0]})

    found = together.mapInPandas(centred, "number long, rest double").groupBy("number").agg(F.sum("rest").alias("rest")).toPandas()
    rest = np.zeros(stations)
    rest[found["number"]] = found["rest"]
    return rest


def linked_stations(together: DataFrame, stations: int) -> np.ndarray:
    """The smallest number that each station is linked to over shared times, directly or not."""
    label = np.arange(stations)
    while True:
        current = label

        def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            least = current.copy()
            for batch in batches:
                for held in batch["held"]:
                    number = np.asarray(held)[::2].astype(np.int64)
                    least[number] = np.minimum(least[number], current[number].min())
            changed = np.flatnonzero(least < current)
            yield pd.DataFrame({"number": changed, "least": least[changed]})

        found = together.mapInPandas(smallest, "number long, least long").groupBy("number").agg(F.min("least").alias("least")).toPandas()
        if not len(found):
            return label
        label = label.copy()
        # A group's old name follows too, so long chains of stations need few passes.
        np.minimum.at(label, current[found["number"]], found["least"].to_numpy())
        label[found["number"]] = np.minimum(label[found["number"]], found["least"])
        while (label[label] != label).any():
            label = label[label]


def network_offsets(observations: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Least-squares offsets of the stations beside a level that all share at each time.

    Levels are eliminated, and the equations for the offsets are solved by conjugate gradients: each step
    is one pass over the temperatures. The driver holds a few numbers per station, never observations.
    """
    spark = observations.sparkSession
    ensure_checkpoint_dir(spark)
    temperatures = station_temperatures(observations).checkpoint()
    counted = temperatures.groupBy("station").agg(F.count("*").alias("n")).orderBy("station").toPandas()
    columns = "station string, station_group string, ta_offset double, values long"
    if not len(counted):
        return spark.createDataFrame([], columns)
    stations, weight = len(counted), counted["n"].to_numpy(float)
    numbers = spark.createDataFrame(pd.DataFrame({"station": counted["station"], "number": np.arange(stations, dtype=float)}))
    together = lookup_join(temperatures, numbers, ["station"], "inner").groupBy("obs_time").agg(
        F.flatten(F.collect_list(F.array("number", "ta"))).alias("held")).select("held").checkpoint()
    rest = network_pass(together, stations, None)
    offset, goal = np.zeros(stations), tolerance * max(np.abs(rest / weight).max(), 1e-300)
    scaled = rest / weight
    direction, before = scaled, rest @ scaled
    while np.abs(scaled).max() > goal and before > 0:
        image = network_pass(together, stations, direction)
        curve = direction @ image
        if curve <= 0:
            break
        offset = offset + before / curve * direction
        rest = rest - before / curve * image
        scaled = rest / weight
        after = rest @ scaled
        direction, before = scaled + after / before * direction, after
    group = linked_stations(together, stations)
    offset = offset - (np.bincount(group, offset, stations) / np.maximum(np.bincount(group, minlength=stations), 1))[group]
    names = counted["station"].to_numpy()
    rows = zip(names.tolist(), names[group].tolist(), offset.tolist(), counted["n"].tolist())
    return spark.createDataFrame(list(rows), columns)


def sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's constant temperature offset against the network, for means that survive drop-outs."""
    return network_offsets(tables.observations(spark, data_dir))


# --- change points --------------------------------------------------------------------------------


def level_shifts(levels: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Dates on which a station's ``level`` moves, with the mean levels before and after.

    ``levels`` has one row per ``station`` and ``date``; a station's dates are few enough for one task.
    """

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        borders = best_segments(rows["level"].to_numpy(float), penalty)
        means = [part.mean() for part in np.split(rows["level"].to_numpy(float), borders)]
        return pd.DataFrame({"station": rows["station"][borders], "date": rows["date"][borders],
                             "level_before": means[:-1], "level_after": means[1:]})

    return levels.groupBy("station").applyInPandas(
        shifts, "station string, date date, level_before double, level_after double")


def station_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a station's temperature moved to another level beside its nearest neighbours."""
    compared = neighbour_check(tables.observations(spark, data_dir))
    return level_shifts(compared.select("station", "date", (F.col("ta_mean") - F.col("neighbour_ta_mean")).alias("level")))


# --- temperature map -------------------------------------------------------------------------------


def covered_points(positions: DataFrame, reach_km: float = REACH_KM, steps: int = GRID_STEPS) -> DataFrame:
    """``(station, lat, lon, weight)``: the grid points (``steps`` per degree) within reach of each station."""
    reach = np.degrees(reach_km / EARTH_RADIUS_KM)
    south, north = (F.greatest(F.least(F.col("lat") + d, F.lit(90.0)), F.lit(-90.0)) for d in (-reach, reach))
    rows = positions.withColumn("_row", F.explode(F.sequence(F.ceil(south * steps), F.floor(north * steps))))
    # Farthest longitude on a circle around the station; a circle over a pole meets all of them.
    ratio = F.sin(F.lit(np.radians(reach))) / F.cos(F.radians("lat"))
    width = F.when((F.abs("lat") + reach < 90) & (ratio < 1), F.degrees(F.asin(F.least(ratio, F.lit(1.0))))).otherwise(180.0)
    west, east = F.ceil((F.col("lon") - width) * steps), F.floor((F.col("lon") + width) * steps)
    cells = rows.withColumn("_col", F.explode(F.sequence(west, F.least(east, west + 360 * steps - 1))))
    # Both names of the date line are one meridian, -180.
    column = F.pmod(F.col("_col") + 180 * steps, F.lit(360 * steps)) - 180 * steps
    near = cells.withColumn("_col", column).withColumn("_km", great_circle_km(
        F.col("lat"), F.col("lon"), F.col("_row") / steps, F.col("_col") / steps)).where(F.col("_km") <= reach_km)
    return near.select("station", (F.col("_row") / steps).cast("decimal(3,1)").alias("lat"),
                       (F.col("_col") / steps).cast("decimal(4,1)").alias("lon"),
                       F.pow(F.greatest("_km", F.lit(NEAREST_KM)), F.lit(-2)).alias("weight"))


def interpolated_temperatures(observations: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Hourly temperatures at grid points: the means of stations in reach, the near ones weighted most."""
    ensure_checkpoint_dir(observations.sparkSession)
    points = covered_points(station_positions(observations), reach_km).checkpoint()
    hourly = station_temperatures(observations).groupBy("station", hour_of("obs_time").alias("hour")).agg(F.avg("ta").alias("ta"))
    return lookup_join(hourly, points, ["station"], "inner").groupBy("hour", "lat", "lon").agg(
        F.count("*").alias("stations"), (F.sum(F.col("weight") * F.col("ta")) / F.sum("weight")).alias("ta"))


def hour_of(time: str):
    """Start of the clock hour of a zone-less time."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures on a grid of a tenth of a degree, for a weather map."""
    return interpolated_temperatures(tables.observations(spark, data_dir))


# --- trend and daily cycle ---------------------------------------------------------------------------


def trend_and_cycle(observations: DataFrame, rounds: int = 3, half_days: int = 3) -> DataFrame:
    """Each station's hourly temperature as trend, daily cycle and remainder, which add up to it.

    The trend is the mean of the daily levels within ``half_days`` days; the cycle is the mean deviation
    from the trend per hour of day. Each round takes the daily levels free of the last cycle, so
    that days with missing hours don't bend the trend.
    """
    ensure_checkpoint_dir(observations.sparkSession)
    hourly = station_temperatures(observations).groupBy("station", hour_of("obs_time").alias("hour")).agg(F.avg("ta").alias("ta"))
    parts = hourly.withColumns({"day": F.datediff(F.col("hour").cast("date"), F.lit("1970-01-01").cast("date")),
                                "hour_of_day": F.hour("hour")}).checkpoint()
    near = Window.partitionBy("station").orderBy("day").rangeBetween(-half_days, half_days)
    cycle = parts.select("station", "hour_of_day").distinct().withColumn("daily_cycle", F.lit(0.0))
    for _ in range(rounds):
        free = parts.join(cycle, ["station", "hour_of_day"])
        daily = free.groupBy("station", "day").agg(F.sum(F.col("ta") - F.col("daily_cycle")).alias("level"), F.count("*").alias("n"))
        trend = daily.select("station", "day", (F.sum("level").over(near) / F.sum("n").over(near)).alias("trend"))
        off = parts.join(trend, ["station", "day"]).groupBy("station", "hour_of_day").agg(
            F.avg(F.col("ta") - F.col("trend")).alias("off"))
        every = Window.partitionBy("station")
        cycle = off.select("station", "hour_of_day", (F.col("off") - F.avg("off").over(every)).alias("daily_cycle")).checkpoint()
    free = parts.join(cycle, ["station", "hour_of_day"]).join(trend, ["station", "day"])
    return free.select("station", "hour", "ta", "trend", "daily_cycle",
                       (F.col("ta") - F.col("trend") - F.col("daily_cycle")).alias("remainder"))


def seasonal_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's temperature split into trend, daily cycle and remainder, to see unusual weather."""
    return trend_and_cycle(tables.observations(spark, data_dir))

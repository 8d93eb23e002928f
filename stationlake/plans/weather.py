"""Weather-station jobs over the observation table.

Conventions shared by the jobs:

* ``obs_time`` is the snapshot ``datetime``, else the epoch-nanosecond
  ``time`` truncated to microseconds; rows with neither are ignored unless a job
  says otherwise.
* Local calendar columns are Europe/Amsterdam wall-clock time of ``obs_time``.
* "Distinct rows" count rows that repeat another row in every column once
  (NaN equal to NaN); see :mod:`stationlake.operators.rows`.
* NaN measures count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.time import AMSTERDAM, epoch_micros, local_date, local_hour, local_minute, micros_between, obs_time
from stationlake.operators.lookup import lookup_join
from stationlake.operators.ranking import top_k_per_group
from stationlake.operators.rows import FP_HI, FP_LO, distinct_rows, with_fingerprint
from stationlake.operators.spatial import nearest_neighbours
from stationlake.operators.timeline import BUCKET, CONTEXT, ORDER_KEY, network_grid, with_lookback_copies
from stationlake.plans import warehouse
from stationlake.session import ensure_checkpoint_dir
from stationlake.sources import tables
from stationlake.sources.schemas import MEASURES

HOUR_MICROS = 3_600_000_000
TEN_MINUTES_MICROS = 600_000_000

# Physical bounds (inclusive) used by the range check, per measure.
MEASURE_BOUNDS = {
    "rh": (0.0, 100.0),
    "dd": (0.0, 360.0),
    "ta": (-60.0, 60.0),
    "ff": (0.0, 75.0),
    "D1H": (0.0, 60.0),
    "Q24H": (0.0, 5000.0),
    "p0": (850.0, 1100.0),
}


def measure(name: str) -> Column:
    """A measure with NaN turned into null."""
    c = F.col(f"`{name}`")
    return F.when(~F.isnan(c), c)


def timed(observations: DataFrame) -> DataFrame:
    """Rows that have an observation time, with ``obs_time`` added."""
    return observations.withColumn("obs_time", obs_time()).where(F.col("obs_time").isNotNull())


def timed_distinct(observations: DataFrame, keep: list, zone: str = AMSTERDAM) -> DataFrame:
    """Distinct timed rows projected to ``station``, ``obs_time``, local ``date``/``hour`` and ``keep``."""
    cols = [
        "station",
        obs_time().alias("obs_time"),
        *keep,
    ]
    rows = distinct_rows(observations, cols, keys=["station"]).where(F.col("obs_time").isNotNull())
    return rows.withColumns({"date": local_date("obs_time", zone), "hour": local_hour("obs_time", zone)})


# --- the two published views -------------------------------------------------------------


def rainy_observations_by_station(spark: SparkSession, data_dir: str, threshold: float = 50) -> DataFrame:
    """Rainy observations (``D1H >= 50`` minutes) counted per station name, as a published view."""
    table = warehouse.register_warehouse(spark, tables.observations(spark, data_dir))
    view = warehouse.publish_rainy_view(spark, table, threshold=threshold)
    return spark.table(view)


def rain_view_test_limit(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The rain view in test mode: ordered by name (null last) and cut to ``limit`` rows."""
    table = warehouse.register_warehouse(spark, tables.observations(spark, data_dir))
    view = warehouse.publish_rainy_view(spark, table, view="rainy_observations_by_station_test",
                                        test_run=True, limit=limit)
    return spark.table(view)


def max_daily_sunlight(spark: SparkSession, data_dir: str, zone: str = AMSTERDAM) -> DataFrame:
    """Largest 24-hour sunlight per local date, newest first, as a published view."""
    table = warehouse.register_warehouse(spark, tables.observations(spark, data_dir), zone=zone)
    view = warehouse.publish_sunlight_view(spark, table)
    return spark.table(view)


# --- row-level selections and profiles -------------------------------------------------------


def rainy_observations(spark: SparkSession, data_dir: str, threshold: float = 50) -> DataFrame:
    """Observation rows with at least ``threshold`` minutes of rain in the last hour (NaN never qualifies)."""
    d1h = F.col("D1H")
    return tables.observations(spark, data_dir).where((d1h >= threshold) & ~F.isnan(d1h))


def station_flag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation row as (stationname, station, iso_dataset-is-null); repeats kept."""
    return tables.observations(spark, data_dir).select(
        "stationname", "station", F.col("iso_dataset").isNull().alias("iso_dataset")
    )


def observation_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of observation rows, repeats included; one row."""
    return tables.observations(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count"))


def observation_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first rows in a repeatable order: station, observation time, then the row fingerprint."""
    fingerprinted = with_fingerprint(tables.observations(spark, data_dir))
    ordered = timed(fingerprinted).orderBy("station", "obs_time", FP_HI, FP_LO).limit(rows)
    return ordered.drop(FP_HI, FP_LO)



def station_flags(observations: DataFrame) -> DataFrame:
    """Distinct (stationname, station, iso_dataset-is-null) triples."""
    return observations.select(
        "stationname", "station", F.col("iso_dataset").isNull().alias("iso_dataset")
    ).distinct()


def station_iso_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station with whether its rows lack the iso_dataset metadata."""
    return station_flags(tables.observations(spark, data_dir))


def month_row_count(observations: DataFrame, month: str = "2024-04") -> DataFrame:
    """Rows whose observation time falls in the UTC ``month`` (``yyyy-MM``); one row."""
    start = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
    end = F.add_months(F.lit(f"{month}-01").cast("date"), 1).cast("timestamp_ntz")
    t = obs_time()
    exact = (t >= start) & (t < end)
    # A pushable superset of the exact test lets the scan skip row groups.
    pushable = F.col("datetime").between(start, end) | F.col("datetime").isNull()
    return observations.where(pushable & exact).agg(F.count(F.lit(1)).alias("row_count"))


def lake_month_row_count(spark: SparkSession, data_dir: str, month: str = "2024-04") -> DataFrame:
    """Number of observation rows in one UTC month (repeats included)."""
    return month_row_count(tables.observations(spark, data_dir), month)


def null_profile(observations: DataFrame, measures: tuple = tuple(MEASURES)) -> DataFrame:
    """Per station and measure: rows, nulls and NaNs (all rows, repeats included).

    One wide aggregation per station (partial before the shuffle), then an
    unpivot of its columns into one row per measure.
    """
    quoted = ["`" + m.replace("`", "``") + "`" for m in measures]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.expr(f"count_if({q} IS NULL) AS n{i}") for i, q in enumerate(quoted)]
    aggs += [F.expr(f"count_if(isnan({q})) AS x{i}") for i, q in enumerate(quoted)]
    wide = observations.groupBy("station").agg(*aggs)
    entries = ", ".join(
        f"named_struct('column_name', '{m}', 'null_count', n{i}, 'nan_count', x{i})" for i, m in enumerate(measures)
    )
    return wide.selectExpr("station", "rows", f"inline(array({entries}))").select(
        "station", "column_name", "rows", "null_count", "nan_count"
    )


def observation_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and NaN counts of each of the 91 measures per station."""
    return null_profile(tables.observations(spark, data_dir))


def dewpoint_check(observations: DataFrame) -> DataFrame:
    """Per station over distinct rows: rows with both temperatures, and those with dew point above air temperature."""
    rows = distinct_rows(observations, ["station", measure("ta").alias("ta"), measure("td").alias("td")],
                         keys=["station"])
    both = F.col("ta").isNotNull() & F.col("td").isNotNull()
    return rows.groupBy("station").agg(
        F.count(F.when(both, 1)).alias("checked"),
        F.count(F.when(both & (F.col("td") > F.col("ta")), 1)).alias("violations"),
    )


def dewpoint_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: distinct rows with both temperatures, and those with dew point above air temperature."""
    return dewpoint_check(tables.observations(spark, data_dir))


def range_check(observations: DataFrame, bounds: dict = MEASURE_BOUNDS) -> DataFrame:
    """Per station and measure over distinct rows: present values outside the inclusive bounds."""
    names = list(bounds)
    outside = " OR ".join(f"(NOT isnan(`{m}`) AND `{m}` NOT BETWEEN {lo}D AND {hi}D)" for m, (lo, hi) in bounds.items())
    # Equal rows pass or fail together, so only failing rows need their repeats removed.
    rows = distinct_rows(observations.where(outside), ["station", *[measure(m).alias(m) for m in names]], keys=["station"])
    aggs = []
    for i, m in enumerate(names):
        lo, hi = bounds[m]
        c = F.col(f"`{m}`")
        aggs.append(F.count(F.when(c.isNotNull() & ((c < lo) | (c > hi)), 1)).alias(f"o{i}"))
    wide = rows.groupBy("station").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(f"o{i}").alias("out_of_range"))
                        for i, m in enumerate(names)])
    return wide.select("station", F.inline(entries)).where(F.col("out_of_range") > 0)


def measurement_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside physical bounds, per station and measure."""
    return range_check(tables.observations(spark, data_dir))


# --- daily and hourly summaries ------------------------------------------------------------


def daily_summary(observations: DataFrame, zone: str = AMSTERDAM, rain_threshold: float = 50) -> DataFrame:
    """Temperature, gust, sunlight and rain figures per station and local date over distinct rows."""
    rows = timed_distinct(
        observations,
        [measure("ta").alias("ta"), measure("fx").alias("fx"), measure("Q24H").alias("q24h"),
         measure("D1H").alias("d1h")],
        zone,
    )
    return rows.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("ta").alias("ta_min"),
        F.max("ta").alias("ta_max"),
        F.avg("ta").alias("ta_mean"),
        F.max("fx").alias("fx_max"),
        F.max("q24h").alias("q24h_max"),
        F.count(F.when(F.col("d1h") >= rain_threshold, 1)).alias("rainy_observations"),
    )


def station_daily_summary(spark: SparkSession, data_dir: str, zone: str = AMSTERDAM) -> DataFrame:
    """Daily temperature, gust, sunlight and rain figures per station and local date."""
    return daily_summary(tables.observations(spark, data_dir), zone)


def hourly_means(observations: DataFrame, zone: str = AMSTERDAM) -> DataFrame:
    """Mean temperature, wind speed and humidity per station, local date and local hour."""
    rows = timed_distinct(
        observations, [measure("ta").alias("ta"), measure("ff").alias("ff"), measure("rh").alias("rh")], zone
    )
    return rows.groupBy("station", "date", "hour").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("ta").alias("ta_mean"),
        F.avg("ff").alias("ff_mean"),
        F.avg("rh").alias("rh_mean"),
    )


def station_hourly_means(spark: SparkSession, data_dir: str, zone: str = AMSTERDAM) -> DataFrame:
    """Hourly mean temperature, wind speed and humidity per station in local time."""
    return hourly_means(tables.observations(spark, data_dir), zone)


def completeness(observations: DataFrame, zone: str = AMSTERDAM) -> DataFrame:
    """Per station and local date: its snapshots against the network's snapshots that date."""
    times = timed(observations).select("station", "obs_time").distinct()
    times = times.withColumn("date", local_date("obs_time", zone))
    per_station = times.groupBy("station", "date").agg(F.count(F.lit(1)).alias("snapshots"))
    network = times.select("date", "obs_time").distinct().groupBy("date").agg(
        F.count(F.lit(1)).alias("network_snapshots")
    )
    return per_station.join(network, "date").select(
        "station", "date", "snapshots", "network_snapshots",
        (F.col("snapshots") / F.col("network_snapshots")).alias("completeness"),
    )


def snapshot_completeness(spark: SparkSession, data_dir: str, zone: str = AMSTERDAM) -> DataFrame:
    """Share of the network's snapshots each station reported, per local date."""
    return completeness(tables.observations(spark, data_dir), zone)


def missing_snapshots(observations: DataFrame) -> DataFrame:
    """Network times inside each station's span at which the station has no row."""
    times = timed(observations).select("station", "obs_time").distinct()
    grid = network_grid(times, ["station"], "obs_time")
    return grid.join(times, ["station", "obs_time"], "left_anti")


def missing_station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network snapshot times inside a station's span at which the station was silent."""
    return missing_snapshots(tables.observations(spark, data_dir))


def name_history(observations: DataFrame) -> DataFrame:
    """Names per station with first and last time seen; the name of the latest row is current."""
    rows = timed(observations).where(F.col("stationname").isNotNull())
    hist = rows.groupBy("station", "stationname").agg(
        F.min("obs_time").alias("first_seen"),
        F.max("obs_time").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    latest = F.max(F.struct("last_seen", "stationname")).over(Window.partitionBy("station"))
    return hist.withColumn("is_current", latest["stationname"] == F.col("stationname"))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's names with first and last time seen; the latest name is current."""
    return name_history(tables.observations(spark, data_dir))


# --- rain ------------------------------------------------------------------------------


def rainy_days(observations: DataFrame, zone: str = AMSTERDAM, minutes_over: float = 60) -> DataFrame:
    """Stations per local date whose on-the-hour rain minutes add up to more than ``minutes_over``.

    One chain of aggregates: per (station, date, time) the largest rain minutes
    of the rows at that time, per (station, date) the sum over on-the-hour
    times, per date the stations above the threshold. Every date with any row
    appears, with 0 when no station qualifies.
    """
    rows = timed(observations).withColumns(
        {"date": local_date("obs_time", zone), "_on_hour": local_minute("obs_time", zone) == 0}
    )
    per_time = rows.groupBy("station", "date", "obs_time").agg(
        F.coalesce(F.max(measure("D1H")), F.lit(0.0)).alias("d1h"), F.max("_on_hour").alias("_on_hour")
    )
    per_day = per_time.groupBy("station", "date").agg(
        F.sum(F.when(F.col("_on_hour"), F.col("d1h")).otherwise(0.0)).alias("rain_minutes")
    )
    return per_day.groupBy("date").agg(F.count(F.when(F.col("rain_minutes") > minutes_over, 1)).alias("stations"))


def rainy_station_days(spark: SparkSession, data_dir: str, zone: str = AMSTERDAM) -> DataFrame:
    """Per local day, the stations whose hourly rain minutes add up to more than an hour."""
    return rainy_days(tables.observations(spark, data_dir), zone)


def spells(observations: DataFrame, step_micros: int = TEN_MINUTES_MICROS) -> DataFrame:
    """Maximal runs of rainy times (``D1H > 0``) spaced exactly one step apart, per station.

    Rows are bucketed by (station, UTC day) with the previous day's last step
    copied in as context. Within a bucket a time starts a spell
    when the time before it is not the rainy time one step earlier; a running
    maximum of starts labels each time with its spell, and each bucket collapses
    to one fragment per spell. Fragments that continue a spell from an earlier
    day take the latest start of the station's earlier days; from there on only
    the small fragment table moves.
    """
    d1h = measure("D1H")
    rows = timed(observations).select("station", "obs_time", F.when(d1h > 0, d1h).alias("d1h"))
    placed = with_lookback_copies(rows, "obs_time", step_micros)
    # Aggregate per time before the window's shuffle: copies of a row collapse map-side.
    times = placed.groupBy("station", BUCKET, CONTEXT, ORDER_KEY, "obs_time").agg(F.max("d1h").alias("d1h"))
    in_bucket = Window.partitionBy("station", BUCKET).orderBy(ORDER_KEY, CONTEXT)
    previous = F.lag(F.when(F.col("d1h").isNotNull(), F.col(ORDER_KEY))).over(in_bucket)
    # Dry times stay until the starts are set: one between two rainy times ends the spell.
    starts = times.withColumn("_before", previous).where(F.col("d1h").isNotNull()).withColumn(
        "_start",
        F.when(~F.col(CONTEXT) & (F.col("_before").isNull() | (F.col("_before") != F.col(ORDER_KEY) - step_micros)), F.col("obs_time")),
    )
    running = Window.partitionBy("station", BUCKET).orderBy(ORDER_KEY, CONTEXT).rowsBetween(
        Window.unboundedPreceding, 0
    )
    labelled = starts.withColumn("_local_start", F.max("_start").over(running)).where(~F.col(CONTEXT))
    fragments = labelled.groupBy("station", BUCKET, "_local_start").agg(
        F.min("obs_time").alias("_first"),
        F.max("obs_time").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.max("d1h").alias("_max"),
    )
    # Latest start on any earlier day of the station; fragments are few, so this window is small.
    day_number = F.datediff(F.col(BUCKET), F.lit("1970-01-01").cast("date"))
    earlier = Window.partitionBy("station").orderBy(day_number).rangeBetween(Window.unboundedPreceding, -1)
    resolved = fragments.withColumn(
        "spell_start", F.coalesce("_local_start", F.max("_local_start").over(earlier))
    )
    return resolved.groupBy("station", "spell_start").agg(
        F.max("_last").alias("spell_end"),
        F.sum("_n").cast("long").alias("snapshots"),
        F.max("_max").alias("max_d1h"),
    )


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's spells of rain: runs of consecutive ten-minute snapshots with rain."""
    return spells(tables.observations(spark, data_dir))


# --- temperature -----------------------------------------------------------------------------


def rolling_hour_mean(observations: DataFrame, window_micros: int = HOUR_MICROS) -> DataFrame:
    """Trailing one-hour mean temperature per station and time, windowed per station and UTC day."""
    rows = timed_distinct(observations, [measure("ta").alias("ta")])
    placed = with_lookback_copies(rows, "obs_time", window_micros)
    # Sums per time are partly formed before the shuffle, so a busy station sends few rows.
    per_time = placed.groupBy("station", BUCKET, CONTEXT, ORDER_KEY, "obs_time").agg(
        F.sum("ta").alias("_sum"), F.count("ta").alias("_n")
    )
    frame = (
        Window.partitionBy("station", BUCKET).orderBy(ORDER_KEY).rangeBetween(-window_micros + 1, 0)
    )
    rolled = per_time.withColumns(
        {"_wsum": F.sum("_sum").over(frame), "values": F.sum("_n").over(frame)}
    ).where(~F.col(CONTEXT))
    return rolled.select(
        "station", "obs_time",
        F.when(F.col("values") > 0, F.col("_wsum") / F.col("values")).alias("ta_mean_1h"),
        F.col("values").cast("long").alias("values"),
    )


def rolling_hour_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-hour mean temperature, window (t - 60 min, t], per station and snapshot."""
    return rolling_hour_mean(tables.observations(spark, data_dir))


def gap_fill(observations: DataFrame, carry_micros: int = HOUR_MICROS) -> DataFrame:
    """Temperature on each station's network-time grid, carrying the last value forward up to an hour."""
    times = timed(observations).select("station", "obs_time", measure("ta").alias("ta"))
    observed = times.groupBy("station", "obs_time").agg(F.max("ta").alias("observed_ta"))
    grid = network_grid(observed.select("station", "obs_time"), ["station"], "obs_time")
    cells = grid.join(observed, ["station", "obs_time"], "left")
    placed = with_lookback_copies(cells, "obs_time", carry_micros)
    frame = Window.partitionBy("station", BUCKET).orderBy(ORDER_KEY).rangeBetween(-carry_micros, -1)
    filled = placed.withColumn("_prior", F.last("observed_ta", ignorenulls=True).over(frame)).where(
        ~F.col(CONTEXT)
    )
    return filled.select(
        "station", "obs_time", "observed_ta",
        F.coalesce("observed_ta", "_prior").alias("ta"),
        (F.col("observed_ta").isNull() & F.col("_prior").isNotNull()).alias("filled"),
    )


def gap_filled_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature on the full snapshot grid per station, carrying values forward up to an hour."""
    return gap_fill(tables.observations(spark, data_dir))


def anomalies(observations: DataFrame, zone: str = AMSTERDAM, min_values: int = 10,
              sigmas: float = 3.0) -> DataFrame:
    """Distinct rows whose temperature is more than ``sigmas`` population deviations from the station's local-day mean."""
    rows = timed_distinct(observations, [measure("ta").alias("ta")], zone).where(F.col("ta").isNotNull())
    day = Window.partitionBy("station", "date")
    stats = rows.withColumns(
        {
            "_n": F.count("ta").over(day),
            "day_mean": F.avg("ta").over(day),
            "day_sd": F.stddev_pop("ta").over(day),
        }
    )
    return stats.where(
        (F.col("_n") >= min_values) & (F.abs(F.col("ta") - F.col("day_mean")) > sigmas * F.col("day_sd"))
    ).select("station", "obs_time", "ta", "day_mean", "day_sd")


def temperature_anomalies(spark: SparkSession, data_dir: str, zone: str = AMSTERDAM) -> DataFrame:
    """Temperatures more than three standard deviations from the station's local-day mean."""
    return anomalies(tables.observations(spark, data_dir), zone)


def temperature_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate median and 95th percentile of temperature per station."""
    present = observations.where(measure("ta").isNotNull())
    rows = distinct_rows(present, ["station", measure("ta").alias("ta")], keys=["station"])
    q = F.percentile_approx("ta", [0.5, 0.95], accuracy)
    return rows.groupBy("station").agg(F.count(F.lit(1)).alias("values"), q.alias("_q")).select(
        "station", "values", F.col("_q")[0].alias("ta_p50"), F.col("_q")[1].alias("ta_p95")
    )


def station_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of air temperature per station."""
    return temperature_quantiles(tables.observations(spark, data_dir))


# --- sunlight and wind -------------------------------------------------------------------


def sunniest(observations: DataFrame, zone: str = AMSTERDAM, k: int = 3) -> DataFrame:
    """The ``k`` stations with the largest 24-hour sunlight per local date; ties to the smaller code."""
    per_station = (
        timed(observations)
        .withColumn("date", local_date("obs_time", zone))
        .groupBy("date", "station")
        .agg(F.max(measure("Q24H")).alias("max_q24h"))
        .where(F.col("max_q24h").isNotNull())
    )
    top = top_k_per_group(per_station, ["date"], [F.col("max_q24h").desc(), F.col("station").asc()], k)
    return top.select("date", F.col("rank").cast("int").alias("rank"), "station", "max_q24h")


def sunniest_stations_per_day(spark: SparkSession, data_dir: str, zone: str = AMSTERDAM) -> DataFrame:
    """The three stations with the highest 24-hour sunlight on each local date."""
    return sunniest(tables.observations(spark, data_dir), zone)


def rose(observations: DataFrame) -> DataFrame:
    """Counts and shares of 30-degree direction sectors and speed bands per station over distinct rows."""
    present = observations.where(measure("dd").isNotNull() & measure("ff").isNotNull())
    rows = distinct_rows(present, ["station", measure("dd").alias("dd"), measure("ff").alias("ff")], keys=["station"])
    sector = F.floor(F.pmod(F.col("dd") + 15, F.lit(360.0)) / 30).cast("int")
    ff = F.col("ff")
    band = F.when(ff < 2, 0).when(ff < 5, 1).when(ff < 10, 2).otherwise(3)
    counts = rows.groupBy("station", sector.alias("sector"), band.alias("speed_band")).agg(
        F.count(F.lit(1)).alias("observations")
    )
    total = F.sum("observations").over(Window.partitionBy("station"))
    return counts.withColumn("share", F.col("observations") / total)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind frequency by 30-degree direction sector and speed band per station."""
    return rose(tables.observations(spark, data_dir))


# --- stations in space --------------------------------------------------------------------


def station_positions(observations: DataFrame) -> DataFrame:
    """Each station's lat/lon from its latest row with both present (ties: smallest lat, then lon)."""
    rows = timed(observations).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    )
    pick = F.min(F.struct((-epoch_micros("obs_time")).alias("t"), "lat", "lon"))
    return rows.groupBy("station").agg(pick.alias("_p")).select(
        "station", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon")
    )


def nearest_pairs(observations: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Each positioned station's nearest other station by great-circle distance."""
    points = station_positions(observations).withColumnRenamed("station", "id")
    return nearest_neighbours(points, cell_deg).select(
        F.col("id").alias("station"), F.col("nearest_id").alias("nearest_station"), "distance_km"
    )


def nearest_station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's nearest other station and the great-circle distance in km."""
    return nearest_pairs(tables.observations(spark, data_dir))


def neighbour_check(observations: DataFrame, neighbours: int = 3, zone: str = AMSTERDAM) -> DataFrame:
    """Per station and local date: mean temperature against that of the nearest stations at the same times."""
    points = station_positions(observations).withColumnRenamed("station", "id")
    near = nearest_neighbours(points, k=neighbours).select(F.col("id").alias("station"), F.col("nearest_id").alias("_near"))
    ta = timed(observations).groupBy("station", "obs_time").agg(F.max(measure("ta")).alias("ta")).where("ta IS NOT NULL")
    theirs = lookup_join(ta.withColumnRenamed("station", "_of"), near, F.col("_of") == F.col("_near"), "inner").groupBy(
        "station", "obs_time").agg(F.avg("ta").alias("_near_ta"))
    return ta.join(theirs, ["station", "obs_time"]).groupBy("station", local_date("obs_time", zone).alias("date")).agg(
        F.count("*").alias("compared"), F.avg("ta").alias("ta_mean"), F.avg("_near_ta").alias("neighbour_ta_mean"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily temperature beside its three nearest neighbours', to reveal drifting sensors."""
    return neighbour_check(tables.observations(spark, data_dir))


# --- latest values ---------------------------------------------------------------------------


def latest_values(observations: DataFrame, measures: tuple = tuple(MEASURES)) -> DataFrame:
    """Per station and measure: the latest value present, when it was observed and its age in minutes.

    Two scans with small shuffles: first each measure's latest time, then the largest value at
    that time. Age counts from the latest time of the whole table.
    """
    ensure_checkpoint_dir(observations.sparkSession)
    rows, quoted = timed(observations), [f"`{m}`" for m in measures]
    latest = rows.groupBy(F.col("station").alias("_station")).agg(F.max("obs_time").alias("_newest"), *[
        F.expr(f"max(CASE WHEN {q} IS NOT NULL AND NOT isnan({q}) THEN obs_time END) AS _t{i}") for i, q in enumerate(quoted)
    ]).checkpoint()
    newest = latest.agg(F.max("_newest").cast("string")).first()[0]
    at = lookup_join(rows, latest, F.col("station").eqNullSafe(F.col("_station")), "inner")
    wide = at.groupBy("station").agg(*[
        F.expr(f"max(CASE WHEN obs_time = _t{i} AND NOT isnan({q}) THEN {q} END) AS _v{i}") for i, q in enumerate(quoted)
    ], *[F.max(f"_t{i}").alias(f"_t{i}") for i in range(len(quoted))])
    entries = ", ".join(f"named_struct('column_name', '{m}', 'value', _v{i}, 'observed_at', _t{i})" for i, m in enumerate(measures))
    age = micros_between("observed_at", F.lit(newest).cast("timestamp_ntz")) / 60_000_000
    return wide.selectExpr("station", f"inline(array({entries}))").withColumn("age_minutes", age)


def latest_station_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest value of every measure and its age, for a live board and to find dead sensors."""
    return latest_values(tables.observations(spark, data_dir))


# --- extremes ---------------------------------------------------------------------------------


def gust_extremes(observations: DataFrame, zone: str = AMSTERDAM) -> DataFrame:
    """Per station and local month: the strongest gust and the first time it was reported."""
    rows = timed_distinct(observations, [measure("fx").alias("fx")], zone).where(F.col("fx").isNotNull())
    month = F.format_string("%04d-%02d", F.year("date"), F.month("date"))
    # Largest gust first; among equal gusts the earliest time wins.
    best = F.max(F.struct(F.col("fx"), (-epoch_micros("obs_time")).alias("_t"), F.col("obs_time")))
    return rows.groupBy("station", month.alias("month")).agg(best.alias("_b"), F.count(F.lit(1)).alias("observations")).select(
        "station", "month", F.col("_b.fx").alias("fx_max"), F.col("_b.obs_time").alias("fx_max_time"), "observations"
    )


def station_gust_extremes(spark: SparkSession, data_dir: str, zone: str = AMSTERDAM) -> DataFrame:
    """The strongest gust per station and local month, with when it was first reported."""
    return gust_extremes(tables.observations(spark, data_dir), zone)

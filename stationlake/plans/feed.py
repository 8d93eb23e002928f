"""Weather feed jobs: the file listing, deliveries of snapshot grids, and landing them in the lake.

A feed file ``..._yyyyMMddHHmm.nc`` holds one ten-minute snapshot as labelled
arrays. Files can arrive late, be delivered more than once (the later delivery
corrects values), be malformed, be listed without a payload, or be empty.
Landing flattens the latest well-formed delivery of every listed, non-empty
file into observation rows and files them under their snapshot time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.filenames import file_time_token, lake_key, parse_file_time
from stationlake.functions.time import micros_between, obs_time
from stationlake.operators.grid import grid_cells, malformed
from stationlake.operators.rows import distinct_rows
from stationlake.session import shared_dir
from stationlake.sinks import writers
from stationlake.sources import tables
from stationlake.sources.schemas import MEASURES, OBSERVATION_SCHEMA

LAKE_PARTITIONS = ("p_year", "p_month", "p_day", "p_hour", "p_minute")


# --- the listing ------------------------------------------------------------------------


def manifest(files: DataFrame) -> DataFrame:
    """The listing with the name's token, the snapshot time it names and the lake key."""
    with_token = files.withColumn("token", file_time_token("filename"))
    with_time = with_token.withColumn("file_time", parse_file_time("token"))
    return with_time.withColumn("lake_key", lake_key("file_time")).select(
        "filename", "size", "created", "last_modified", "token", "file_time", "lake_key"
    )


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed feed file with the snapshot time and lake key parsed from its name."""
    return manifest(tables.feed_files(spark, data_dir))


def newest_files(files: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most recently created files (creation time, not name order)."""
    return files.orderBy(F.col("created").desc(), F.col("filename").desc()).limit(k)


def latest_feed_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently created feed file, with its parsed snapshot time and lake key."""
    return newest_files(manifest(tables.feed_files(spark, data_dir)), 1)


def arrival_delay(files: DataFrame, late_minutes: float = 60.0) -> DataFrame:
    """Files, late files and delay figures per UTC hour of the snapshot time named by the file."""
    rows = manifest(files).where(F.col("file_time").isNotNull())
    delay = micros_between("file_time", "created") / 60_000_000.0
    return rows.withColumn("_delay", delay).groupBy(F.hour("file_time").cast("int").alias("file_hour")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_delay") > late_minutes, 1)).alias("late_files"),
        F.avg("_delay").alias("avg_delay_minutes"),
        F.max("_delay").alias("max_delay_minutes"),
    )


def feed_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late feed files arrive (minutes after their snapshot time), by UTC hour of the snapshot."""
    return arrival_delay(tables.feed_files(spark, data_dir))


# --- deliveries --------------------------------------------------------------------------


def latest_deliveries(grids: DataFrame) -> DataFrame:
    """The latest delivery (greatest ``created``) of each file name, with a ``_malformed`` flag."""
    flagged = grids.withColumn("_malformed", malformed(grids))
    latest = grids.groupBy("filename").agg(F.max("created").alias("created"))
    return flagged.join(latest, ["filename", "created"], "left_semi")


def backlog(files: DataFrame, grids: DataFrame) -> DataFrame:
    """Files that cannot be landed, with the reason."""
    state = grids.select("filename", "created", malformed(grids).alias("_bad")).groupBy("filename").agg(
        F.max(F.struct("created", "_bad")).alias("_latest")
    )
    listed = files.select("filename", "size", F.lit(True).alias("_listed"))
    joined = listed.join(state, "filename", "full")
    reason = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("_latest").isNull(), "no payload")
        .when(F.col("_latest._bad"), "malformed")
        .when(F.col("size") == 0, "empty")
    )
    return joined.select("filename", reason.alias("reason")).where(F.col("reason").isNotNull())


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files that cannot be landed: no payload, malformed, empty or unlisted."""
    return backlog(tables.feed_files(spark, data_dir), tables.snapshot_grids(spark, data_dir))


def redeliveries(grids: DataFrame) -> DataFrame:
    """Files delivered more than once, and the cells the latest delivery changed."""
    counts = grids.groupBy("filename").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    ).where(F.col("deliveries") >= 2)
    repeated = grids.join(counts.select("filename"), "filename", "left_semi").withColumn(
        "_bad", malformed(grids)
    )
    ends = repeated.join(
        counts.select("filename", "first_created", "last_created"), "filename"
    ).where((F.col("created") == F.col("first_created")) | (F.col("created") == F.col("last_created")))
    cells = grid_cells(ends, carry=("filename", "created", "first_created", "last_created", "_bad"),
                       nan_as_null=False)
    first = cells.where(F.col("created") == F.col("first_created"))
    last = cells.where(F.col("created") == F.col("last_created"))
    a = first.select("filename", "station", "time", _measure_vector(nan_as_null=False).alias("a"))
    b = last.select("filename", "station", "time", _measure_vector(nan_as_null=False).alias("b"))
    pairs = a.join(b, ["filename", "station", "time"])
    # Cells present in both deliveries that differ; NaN equals NaN in Spark's comparison.
    zipped = F.arrays_zip(F.col("a").alias("x"), F.col("b").alias("y"))
    changed = F.size(F.filter(zipped, lambda p: p["x"].isNotNull() & p["y"].isNotNull() & (p["x"] != p["y"])))
    per_file = pairs.groupBy("filename").agg(F.sum(changed).cast("long").alias("_changed"))
    bad = ends.groupBy("filename").agg(F.max(F.col("_bad").cast("int")).alias("_any_bad"))
    return (
        counts.join(per_file, "filename", "left")
        .join(bad, "filename", "left")
        .select(
            "filename", "deliveries", "first_created", "last_created",
            F.when(F.col("_any_bad") == 1, F.lit(None).cast("long"))
            .otherwise(F.coalesce("_changed", F.lit(0)).cast("long")).alias("changed_cells"),
        )
    )


def snapshot_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, with how many values the latest delivery changed."""
    return redeliveries(tables.snapshot_grids(spark, data_dir))


# --- landing -----------------------------------------------------------------------------


def landable(files: DataFrame, grids: DataFrame) -> DataFrame:
    """Latest well-formed deliveries of listed, non-empty files."""
    latest = latest_deliveries(grids).where(~F.col("_malformed"))
    listed = files.where(F.col("size") > 0).select("filename")
    return latest.join(listed, "filename", "left_semi")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame) -> DataFrame:
    """Project rows onto the observation schema: present columns cast, missing ones typed nulls.

    Written as one list of SQL expressions; for a 104-column schema that is much
    cheaper to build than one column object per field.
    """
    exprs = []
    for field in OBSERVATION_SCHEMA.fields:
        kind = field.dataType.simpleString()
        source = _q(field.name) if field.name in df.columns else "NULL"
        exprs.append(f"CAST({source} AS {kind}) AS {_q(field.name)}")
    return df.selectExpr(*exprs)


def flatten_deliveries(deliveries: DataFrame) -> DataFrame:
    """One observation row per station and time of each delivery, stamped with the file's snapshot time."""
    cells = grid_cells(deliveries, carry=("filename", "created"))
    stamped = cells.withColumn("datetime", parse_file_time(file_time_token("filename")))
    return conform(stamped)


def landed_rows(files: DataFrame, grids: DataFrame) -> DataFrame:
    """Observation rows of every landable delivery (see :func:`landable`)."""
    return flatten_deliveries(landable(files, grids))


def weather_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows from the latest well-formed delivery of every listed, non-empty feed file."""
    return landed_rows(tables.feed_files(spark, data_dir), tables.snapshot_grids(spark, data_dir))


def with_lake_partitions(rows: DataFrame) -> DataFrame:
    """Add the UTC partition columns of the lake: the snapshot time, else the observation time."""
    t = obs_time()
    return rows.withColumns(
        {
            "p_year": F.year(t),
            "p_month": F.month(t),
            "p_day": F.dayofmonth(t),
            "p_hour": F.hour(t),
            "p_minute": F.minute(t),
        }
    )


def land(rows: DataFrame, lake: str) -> str:
    """File observation rows in the lake under their time; landing a snapshot again replaces only it.

    Rows without any time are kept in a partition of their own.
    """
    partitioned = with_lake_partitions(rows)
    # A rebalance by snapshot keeps each snapshot in few files; adaptive execution splits a
    # snapshot too large for one task (even one made of copies of a single row) and merges
    # small ones, without a sampling pass over the input.
    clustered = partitioned.hint("rebalance", *LAKE_PARTITIONS)
    return writers.write_partitions(clustered, lake, LAKE_PARTITIONS)


def weather_feed_lake(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Land the feed in a partitioned lake and read back what the lake holds."""
    if lake is None:
        digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:16]
        lake = f"{shared_dir(spark)}/stationlake/lake/weather/{digest}"
    land(weather_feed_landing(spark, data_dir), lake)
    return spark.read.schema(
        OBSERVATION_SCHEMA
    ).parquet(lake).select(*OBSERVATION_SCHEMA.fieldNames())


def _measure_vector(nan_as_null: bool = True) -> Column:
    """All measures of a row as one array, in table order (NaN as null when asked)."""
    items = [
        f"CASE WHEN isnan({_q(m)}) THEN NULL ELSE {_q(m)} END" if nan_as_null else _q(m) for m in MEASURES
    ]
    return F.expr("array(" + ", ".join(items) + ")")


def differing_count(left: str, right: str) -> Column:
    """Positions where two equally long arrays differ, null equal to null."""
    pairs = F.arrays_zip(F.col(left).alias("a"), F.col(right).alias("b"))
    return F.size(F.filter(pairs, lambda p: ~p["a"].eqNullSafe(p["b"])))


def reconcile(landed: DataFrame, observations: DataFrame) -> DataFrame:
    """Pairs of landed rows and distinct lake rows with equal station and snapshot time, with differing measures."""
    held = distinct_rows(
        observations, ["station", "datetime", _measure_vector().alias("held")], keys=["station"]
    ).where(F.col("datetime").isNotNull())
    fresh = landed.where(F.col("datetime").isNotNull()).select("station", "datetime", _measure_vector().alias("fresh"))
    pairs = fresh.join(held, ["station", "datetime"])
    return pairs.select("station", "datetime", differing_count("fresh", "held").cast("int").alias("differing_measures"))


def feed_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshly landed feed rows against the lake rows held for the same station and snapshot."""
    landed = weather_feed_landing(spark, data_dir)
    return reconcile(landed, tables.observations(spark, data_dir))



def daily_coverage(files: DataFrame, grids: DataFrame, snapshots_per_day: int = 144) -> DataFrame:
    """Per regional network and UTC date of the named snapshot: files listed, delivered and landable.

    ``coverage`` is the share of the day's ``snapshots_per_day`` ten-minute
    snapshots that can be landed. Files whose name carries no valid time are
    left out.
    """
    network = F.regexp_extract("filename", r"_(R[0-9]+)_", 1)
    listed = manifest(files).where(F.col("file_time").isNotNull()).select("filename", "size")
    delivered = grids.select("filename").distinct().withColumn("_delivered", F.lit(True))
    ok = landable(files, grids).select("filename").distinct().withColumn("_landable", F.lit(True))
    names = listed.select("filename").unionByName(delivered.select("filename")).distinct()
    named = names.withColumn("file_time", parse_file_time(file_time_token("filename"))).where(
        F.col("file_time").isNotNull()
    )
    joined = (
        named.join(listed.withColumn("_listed", F.lit(True)), "filename", "left")
        .join(delivered, "filename", "left")
        .join(ok, "filename", "left")
    )
    return joined.groupBy(network.alias("network"), F.col("file_time").cast("date").alias("date")).agg(
        F.count(F.when(F.col("_listed"), 1)).alias("listed"),
        F.count(F.when(F.col("_delivered"), 1)).alias("delivered"),
        F.count(F.when(F.col("_landable"), 1)).alias("landable"),
    ).withColumn("coverage", F.col("landable") / F.lit(float(snapshots_per_day)))


def feed_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regional network and UTC day: feed files listed, delivered and landable, and the landable share."""
    return daily_coverage(tables.feed_files(spark, data_dir), tables.snapshot_grids(spark, data_dir))

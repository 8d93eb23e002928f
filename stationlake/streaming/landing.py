"""Incremental landing of feed deliveries and incremental warehouse loads.

``land_deliveries`` streams delivered snapshot-grid files into the partitioned
lake. Each micro-batch rebuilds the snapshots it touches from the latest
deliveries of all their files, so the lake does not depend on how deliveries
fall into batches: another network's file keeps its rows, and a malformed
redelivery removes the rows it supersedes. Deliveries are kept by snapshot day in
``_deliveries`` beside the lake, so a batch reads only the days it touches, however
much was delivered before. Files that the listing does not name yet are remembered in
a small ``_waiting`` table and retried by later runs.

``load_warehouse`` streams the lake into the warehouse table. A re-landed
snapshot arrives as a new file, so appending would double it; instead each
batch finds the local dates it touches, rebuilds those dates from the lake
(a local date spans two UTC days) and replaces only those date partitions. The dates
come from the names of the new files, so a snapshot that lost all its rows counts too.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stationlake.functions.filenames import file_time_token, parse_file_time
from stationlake.functions.time import AMSTERDAM, local_date, obs_time
from stationlake.plans import feed
from stationlake.plans.loads import CALENDAR, reported, with_calendar
from stationlake.plans.warehouse import warehouse_rows
from stationlake.sinks import writers
from stationlake.sources.lake import LAKE_PARTITIONS, lake_schema
from stationlake.sources.schemas import OBSERVATION_SCHEMA, SNAPSHOT_GRID_SCHEMA

WAITING_SCHEMA = StructType([StructField("filename", StringType())])
KEPT_SCHEMA = StructType([*SNAPSHOT_GRID_SCHEMA.fields, StructField("p_day", StringType())])
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def keep_deliveries(batch: DataFrame, batch_id: int, kept: str) -> None:
    """File a batch's deliveries by snapshot day; a repeated batch replaces what it wrote before."""
    day = F.substring(file_time_token("filename"), 1, 8)
    rows = batch.withColumn("p_day", day).withColumn("p_batch", F.lit(batch_id))
    writers.write_partitions(rows.hint("rebalance", "p_day"), kept, ["p_day", "p_batch"])


def deliveries_of(spark: SparkSession, kept: str, tokens: list[str]) -> DataFrame:
    """The kept deliveries of the snapshots with the given time tokens; only their days are read."""
    rows = spark.read.schema(KEPT_SCHEMA).parquet(kept).where(F.col("p_day").isin(sorted({t[:8] for t in tokens})))
    return rows.where(file_time_token("filename").isin(tokens)).drop("p_day")


def land_snapshots(names: DataFrame, kept: str, listing: DataFrame, lake: str) -> None:
    """Rebuild the lake partitions of the snapshots that the feed files ``names`` belong to."""
    spark = names.sparkSession
    token = file_time_token("filename")
    touched = names.select(token.alias("token"), parse_file_time(token).alias("datetime")).distinct().collect()
    rows = feed.landed_rows(listing, deliveries_of(spark, kept, [r["token"] for r in touched]))
    feed.land(rows, lake)
    filled = {r["datetime"] for r in rows.select("datetime").distinct().collect()}
    for time in {r["datetime"] for r in touched} - filled - {None}:
        keys = zip(LAKE_PARTITIONS, (time.year, time.month, time.day, time.hour, time.minute))
        folder = "/".join([lake.rstrip("/"), *(f"{name}={value}" for name, value in keys)])
        writers.replace_parquet(spark.createDataFrame([], OBSERVATION_SCHEMA), folder)


def land_deliveries(spark: SparkSession, deliveries: str, listing: DataFrame, lake: str, checkpoint: str,
                    files_per_batch: int = 64) -> None:
    """Land every delivery file under ``deliveries`` not yet processed, then stop."""
    waiting, kept = (f"{lake.rstrip('/')}/{name}" for name in ("_waiting", "_deliveries"))
    listed = listing.where(F.col("size") > 0).select("filename")
    spark.createDataFrame([], WAITING_SCHEMA).write.mode("append").parquet(waiting)
    late = spark.read.schema(WAITING_SCHEMA).parquet(waiting).distinct().join(listed, "filename", "left_semi")
    if not late.isEmpty():
        land_snapshots(late, kept, listing, lake)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        keep_deliveries(batch, batch_id, kept)
        names = batch.select("filename")
        names.join(listed, "filename", "left_anti").distinct().write.mode("append").parquet(waiting)
        land_snapshots(names, kept, listing, lake)

    stream = (
        spark.readStream.schema(SNAPSHOT_GRID_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(deliveries)
    )
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(land_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def rebuild_dates(spark: SparkSession, lake: str, dates: list, table: str, zone: str = AMSTERDAM) -> None:
    """Replace the warehouse partitions of the given local dates with rows rebuilt from the lake.

    ``table`` is a catalog table name, or a storage path (containing ``/``) for a
    date-partitioned Parquet dataset kept beside the stream's checkpoint.
    """
    if not dates:
        return
    lake_rows = spark.read.schema(lake_schema()).parquet(lake)
    utc_days = sorted({day + timedelta(shift) for day in dates for shift in (-1, 0, 1)})
    near = lake_rows.where(F.make_date("p_year", "p_month", "p_day").isin(utc_days))
    rows = warehouse_rows(near.select(*OBSERVATION_SCHEMA.fieldNames()), zone)
    rebuilt = rows.where(F.col("date").isin(dates))
    if "/" in table:
        writers.write_partitions(rebuilt, table, ["date"])
    else:
        writers.overwrite_table_partitions(rebuilt, table, ["date"])
    filled = {r["date"] for r in rebuilt.select("date").distinct().collect()}
    writers.empty_partitions(rebuilt.limit(0), table, "date", sorted(set(dates) - filled))


def load_warehouse(spark: SparkSession, lake: str, table: str, checkpoint: str, zone: str = AMSTERDAM,
                   files_per_batch: int = 256) -> None:
    """Bring the warehouse table up to date with every lake file not yet loaded, then stop."""
    stream = (
        spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .option("ignoreMissingFiles", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(lake)
    )

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        keys = [F.regexp_extract("path", f"/{name}=([0-9]+)/", 1).try_cast("int") for name in LAKE_PARTITIONS]
        touched = local_date(F.make_timestamp_ntz(*keys, F.lit(0)), zone)
        dates = [r["date"] for r in batch.select(touched.alias("date")).distinct().collect() if r["date"]]
        rebuild_dates(spark, lake, dates, table, zone)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def incremental_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered snapshot grids into the partitioned lake; returns what the lake holds."""
    from stationlake.sources import tables
    from stationlake.sources.lake import read_lake
    from stationlake.streaming.results import stream_home

    source = tables.table_glob(data_dir, "snapshot_grids")
    home = stream_home(spark, "incremental_landing", source)
    land_deliveries(spark, source, tables.feed_files(spark, data_dir), f"{home}/lake", f"{home}/checkpoint")
    return read_lake(spark, f"{home}/lake").select(*OBSERVATION_SCHEMA.fieldNames())


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the grids into the lake and the lake into a date-partitioned warehouse dataset; returns it.

    The lake, the warehouse dataset and both checkpoints live together in the
    stream's folder under the shared folder, so a later session resumes where
    the last one stopped.
    """
    from stationlake.sources import tables
    from stationlake.streaming.results import stream_home

    source = tables.table_glob(data_dir, "snapshot_grids")
    home = stream_home(spark, "incremental_load", source)
    land_deliveries(spark, source, tables.feed_files(spark, data_dir), f"{home}/lake", f"{home}/checkpoint-land")
    load_warehouse(spark, f"{home}/lake", f"{home}/warehouse", f"{home}/checkpoint-load")
    columns = [*OBSERVATION_SCHEMA.fieldNames(), "obs_time", "date", "hour", "minute"]
    return spark.read.parquet(f"{home}/warehouse").select(*columns)


def load_history(spark: SparkSession, source: str, table: str, checkpoint: str, zone: str = AMSTERDAM,
                 files_per_batch: int = 256) -> None:
    """Bring the date-partitioned dataset ``table`` up to date with new observation files under ``source``.

    Each batch rebuilds the local dates it touches from all files, so late rows join their date and
    a repeated batch changes nothing. Rows without any time form a date of their own.
    """

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        day = local_date(obs_time(), zone)
        dates = [r[0] for r in batch.select(day.alias("date")).distinct().collect()]
        known = [d for d in dates if d]
        wanted = day.isNull() if None in dates else F.lit(False)
        if known:
            # The first condition reaches the scan; a local date lies within a day of its UTC times.
            lo, hi = (F.lit(d).cast("timestamp_ntz") for d in (min(known) - timedelta(1), max(known) + timedelta(2)))
            wanted = wanted | ((F.col("datetime").isNull() | F.col("datetime").between(lo, hi)) & day.isin(known))
        rows = with_calendar(spark.read.schema(OBSERVATION_SCHEMA).parquet(source).where(wanted), zone)
        writers.write_partitions(rows.hint("rebalance", "date"), table, ["date"])

    stream = (
        spark.readStream.schema(OBSERVATION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(source)
    )
    stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch).trigger(
        availableNow=True).start().awaitTermination()


def incremental_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the full weather history current as observation files arrive; returns the history."""
    from stationlake.sources.tables import table_glob
    from stationlake.streaming.results import stream_home

    source = table_glob(data_dir, "observations")
    home = stream_home(spark, "incremental_weather_load", source)
    empty = with_calendar(spark.createDataFrame([], OBSERVATION_SCHEMA))
    empty.write.mode("append").partitionBy("date").parquet(f"{home}/warehouse")
    load_history(spark, source, f"{home}/warehouse", f"{home}/checkpoint")
    return reported(spark.read.schema(empty.schema).parquet(f"{home}/warehouse"), *CALENDAR)

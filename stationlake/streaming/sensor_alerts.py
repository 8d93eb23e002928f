"""Alerts for sensors that fall silent while their station keeps reporting.

A station's reports are summed up by day as runs: stretches of reports that all hold a measure, or all
lack it. New rows are taken in batch by batch; then the runs of the days that they touch are rebuilt,
each day once, so late rows correct them and a repeated batch changes nothing. Alerts are read off the runs joined over midnight; a silent
run that is still open is an alert without an end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.time import obs_time
from stationlake.sinks import writers
from stationlake.sources.schemas import MEASURES
from stationlake.sources.tables import table_glob
from stationlake.streaming.results import stream_home
from stationlake.streaming.weather_streams import observation_stream

MISSED_REPORTS = 2
WORD_BITS = 60
WORDS = -(-len(MEASURES) // WORD_BITS)
REPORTS = "station string, obs_time timestamp_ntz, " + ", ".join(f"held{i} long" for i in range(WORDS)) + ", p_day string"
RUNS = ("station string, column_name string, present boolean, first_at timestamp_ntz, last_at timestamp_ntz, "
        "reports long, firsts array<timestamp_ntz>, p_day string")


def reports(rows: DataFrame) -> DataFrame:
    """One row per station and observation time; the bits of ``held0``, ``held1``... say which measures it holds."""
    words = []
    for word in range(WORDS):
        own = MEASURES[word * WORD_BITS : (word + 1) * WORD_BITS]
        bits = [f"CASE WHEN `{m}` IS NOT NULL AND NOT isnan(`{m}`) THEN {1 << i}L ELSE 0L END" for i, m in enumerate(own)]
        words.append(F.bit_or(F.expr(" | ".join(bits))).alias(f"held{word}"))
    timed = rows.withColumn("obs_time", obs_time()).where("obs_time IS NOT NULL AND station IS NOT NULL")
    return timed.groupBy("station", "obs_time").agg(*words).withColumn("p_day", F.col("obs_time").cast("date").cast("string"))


def joined_runs(runs: DataFrame, keys: list[str], missed: int) -> DataFrame:
    """Neighbouring runs of one kind made one; ``firsts`` keeps the times of a run's first ``missed`` reports."""
    order = Window.partitionBy(*keys).orderBy("first_at")
    begins = F.when(F.lag("present").over(order) == F.col("present"), 0).otherwise(1)
    numbered = runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.first("present").alias("present"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.sum("reports").alias("reports"),
        F.slice(F.array_sort(F.flatten(F.collect_list("firsts"))), 1, missed).alias("firsts")).drop("_run")


def daily_runs(held: DataFrame, missed: int = MISSED_REPORTS) -> DataFrame:
    """Runs of each station, measure and day from its reports."""
    once = held.groupBy("station", "obs_time", "p_day").agg(*[F.bit_or(f"held{i}").alias(f"held{i}") for i in range(WORDS)])
    day = Window.partitionBy("station", "p_day")
    order = day.orderBy("obs_time")
    changed = [F.col(f"held{i}").bitwiseXOR(F.lag(f"held{i}").over(order)) for i in range(WORDS)]
    numbered = once.select(
        "*", F.row_number().over(order).alias("n"), F.lag("obs_time").over(order).alias("before"),
        F.collect_list("obs_time").over(order.rowsBetween(0, missed - 1)).alias("next"),
        F.count("*").over(day).alias("day_reports"), F.max("obs_time").over(day).alias("day_end"),
        # All measures begin a run with the day's first report, later only those that come or go.
        *[F.coalesce(c, F.lit(-1)).alias(f"changed{i}") for i, c in enumerate(changed)])
    entries = ", ".join(
        f"named_struct('column_name', '{m}', 'present', held{i // WORD_BITS} & {1 << i % WORD_BITS}L <> 0, "
        f"'begins', changed{i // WORD_BITS} & {1 << i % WORD_BITS}L <> 0)" for i, m in enumerate(MEASURES))
    begun = numbered.where(" OR ".join(f"changed{i} <> 0" for i in range(WORDS))).selectExpr(
        "station", "p_day", "obs_time", "n", "before", "next", "day_reports", "day_end",
        f"inline(filter(array({entries}), e -> e.begins))")
    runs = Window.partitionBy("station", "p_day", "column_name").orderBy("n")
    return begun.withColumn("reports", F.coalesce(F.lead("n").over(runs), F.col("day_reports") + 1) - F.col("n")).select(
        "station", "column_name", "p_day", "present", F.col("obs_time").alias("first_at"),
        F.coalesce(F.lead("before").over(runs), "day_end").alias("last_at"), "reports",
        F.slice("next", 1, F.least("reports", F.lit(missed)).cast("int")).alias("firsts"))


def alerts(runs: DataFrame, missed: int = MISSED_REPORTS) -> DataFrame:
    """Silent runs of at least ``missed`` reports that follow a report with the measure."""
    whole = joined_runs(runs, ["station", "column_name"], missed)
    order = Window.partitionBy("station", "column_name").orderBy("first_at")
    around = whole.withColumn("last_value_at", F.lag("last_at").over(order)).withColumn(
        "resumed_at", F.lead("first_at").over(order))
    silent = around.where(~F.col("present") & F.col("last_value_at").isNotNull() & (F.col("reports") >= missed))
    return silent.select("station", "column_name", "last_value_at", F.element_at("firsts", missed).alias("alerted_at"),
                         "resumed_at", F.col("reports").alias("missed_reports"))


def alerts_from_files(spark: SparkSession, source: str, home: str, missed: int = MISSED_REPORTS,
                      files_per_batch: int = 16) -> DataFrame:
    """Bring the alerts up to date with every new observation file under ``source``; returns all alerts."""
    held, runs, built = f"{home}/reports-{missed}", f"{home}/runs-{missed}", f"{home}/built-{missed}"

    def take_in(batch: DataFrame, batch_id: int) -> None:
        rows = reports(batch).withColumn("p_batch", F.lit(batch_id).cast("long"))
        writers.write_partitions(rows.hint("rebalance", "p_day"), held, ["p_day", "p_batch"])

    for path, schema, keys in ((held, f"{REPORTS}, p_batch long", ["p_day", "p_batch"]), (runs, RUNS, ["p_day"]),
                               (built, "p_batch long", [])):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*keys).parquet(path)
    observation_stream(spark, source, files_per_batch).writeStream.option(
        "checkpointLocation", f"{home}/checkpoint-{missed}").foreachBatch(take_in).trigger(
        availableNow=True).start().awaitTermination()
    # Batches count as built only after their days' runs are written, so a broken-off rebuild is made up for.
    last = spark.read.schema("p_batch long").parquet(built).agg(F.max("p_batch")).first()[0]
    taken = spark.read.schema(f"{REPORTS}, p_batch long").parquet(held)
    new = taken.where(F.col("p_batch") > (-1 if last is None else last)).groupBy("p_day").agg(F.max("p_batch").alias("p_batch")).collect()
    if new:
        touched = taken.where(F.col("p_day").isin([row["p_day"] for row in new]))
        writers.write_partitions(daily_runs(touched, missed).hint("rebalance", "p_day"), runs, ["p_day"])
        spark.createDataFrame([(max(row["p_batch"] for row in new),)], "p_batch long").write.mode("append").parquet(built)
    return alerts(spark.read.schema(RUNS).parquet(runs), missed)


def dead_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of all silent sensors, with the observation table read as a stream."""
    source = table_glob(data_dir, "observations")
    return alerts_from_files(spark, source, stream_home(spark, "dead_sensor_alerts", source))

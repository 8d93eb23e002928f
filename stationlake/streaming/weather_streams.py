"""Observation streams: the rain view and the sunlight view kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from stationlake.functions.time import AMSTERDAM, local_date, obs_time
from stationlake.sources.schemas import OBSERVATION_SCHEMA
from stationlake.sources.tables import table_glob
from stationlake.streaming.results import read_result, run_to_result, stream_home

RAIN_RESULT_SCHEMA = StructType(
    [StructField("stationname", StringType()), StructField("count_stationname", LongType())]
)
SUNLIGHT_RESULT_SCHEMA = StructType(
    [StructField("max_daily_sunlight", DoubleType()), StructField("date", DateType())]
)


def observation_stream(spark: SparkSession, source: str, files_per_batch: int = 16) -> DataFrame:
    """Observation files under ``source`` read as a stream with the declared schema."""
    return (
        spark.readStream.schema(OBSERVATION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(source)
    )


def rainy_counts(rows: DataFrame, threshold: float = 50) -> DataFrame:
    """The rain view's counts over any observation rows (streaming or batch)."""
    d1h = F.col("D1H")
    return rows.where((d1h >= threshold) & ~F.isnan(d1h)).groupBy("stationname").agg(
        F.count("stationname").alias("count_stationname")
    )


def daily_sunlight(rows: DataFrame, zone: str = AMSTERDAM) -> DataFrame:
    """The sunlight view's figures over any observation rows (streaming or batch)."""
    q = F.when(~F.isnan("Q24H"), F.col("Q24H"))
    return rows.groupBy(local_date(obs_time(), zone).alias("date")).agg(
        F.max(q).alias("max_daily_sunlight")
    ).select("max_daily_sunlight", "date")


def rainy_counts_from_files(spark: SparkSession, source: str, checkpoint: str, result: str) -> DataFrame:
    """Keep the per-name rainy-observation counts of the files under ``source`` in ``result``."""
    run_to_result(rainy_counts(observation_stream(spark, source)), result, checkpoint, "rainy_counts")
    return read_result(spark, result, RAIN_RESULT_SCHEMA)


def daily_sunlight_from_files(spark: SparkSession, source: str, checkpoint: str, result: str,
                              zone: str = AMSTERDAM) -> DataFrame:
    """Keep the largest sunlight per local date of the files under ``source`` in ``result``."""
    run_to_result(daily_sunlight(observation_stream(spark, source), zone), result, checkpoint, "daily_sunlight")
    return read_result(spark, result, SUNLIGHT_RESULT_SCHEMA)


def rainy_station_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rain view over the observation table read as a stream, resumable from its checkpoint."""
    source = table_glob(data_dir, "observations")
    home = stream_home(spark, "rainy_station_counts", source)
    return rainy_counts_from_files(spark, source, f"{home}/checkpoint", f"{home}/result")


def daily_sunlight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sunlight view over the observation table read as a stream; late rows update their date."""
    source = table_glob(data_dir, "observations")
    home = stream_home(spark, "daily_sunlight", source)
    return daily_sunlight_from_files(spark, source, f"{home}/checkpoint", f"{home}/result")

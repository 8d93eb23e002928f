"""Trip stream: valid-trip counts per pickup date kept current as monthly files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from stationlake.plans.trips import parse_trips, pickup_date, valid_trips
from stationlake.sources.schemas import RAW_TRIP_SCHEMA
from stationlake.sources.tables import table_glob
from stationlake.streaming.results import read_result, run_to_result, stream_home

DAILY_COUNT_SCHEMA = StructType([StructField("pickup_date", DateType()), StructField("trips", LongType())])


def trip_stream(spark: SparkSession, source: str, files_per_batch: int = 64) -> DataFrame:
    """Raw trip files under ``source`` read as a stream with the declared text schema."""
    return (
        spark.readStream.schema(RAW_TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(source)
    )


def daily_counts(raw: DataFrame) -> DataFrame:
    """Valid-trip counts per pickup date (streaming or batch input)."""
    return valid_trips(parse_trips(raw)).groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def daily_counts_from_files(spark: SparkSession, source: str, checkpoint: str, result: str) -> DataFrame:
    """Keep valid-trip counts per pickup date of the raw trip files under ``source`` in ``result``."""
    run_to_result(daily_counts(trip_stream(spark, source)), result, checkpoint, "trip_daily_counts")
    return read_result(spark, result, DAILY_COUNT_SCHEMA)


def trip_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-trip counts per pickup date over the trip table read as a stream, resumable."""
    source = table_glob(data_dir, "trip_records")
    home = stream_home(spark, "trip_daily_counts", source)
    return daily_counts_from_files(spark, source, f"{home}/checkpoint", f"{home}/result")

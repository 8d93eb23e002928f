"""Readers for the stored input tables (one Parquet dataset per table under a folder).

Schemas are declared, so no footer inference runs at planning time, and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationlake.sources.schemas import (
    FEED_FILE_SCHEMA,
    OBSERVATION_SCHEMA,
    RAW_TRIP_SCHEMA,
    SNAPSHOT_GRID_SCHEMA,
    TAXI_ZONE_SCHEMA,
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "observations": OBSERVATION_SCHEMA,
    "snapshot_grids": SNAPSHOT_GRID_SCHEMA,
    "feed_files": FEED_FILE_SCHEMA,
    "trip_records": RAW_TRIP_SCHEMA,
    "taxi_zones": TAXI_ZONE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching table ``name`` whether it is stored as one file or as a folder of files.

    File stream sources need a folder or a glob, never a single file path.
    """
    return f"{table_path(data_dir, name)}*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table (lake rows)."""
    return read_table(spark, data_dir, "observations")


def snapshot_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered feed files as labelled arrays."""
    return read_table(spark, data_dir, "snapshot_grids")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's file listing."""
    return read_table(spark, data_dir, "feed_files")


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly trip rows, all text."""
    return read_table(spark, data_dir, "trip_records")


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi zone lookup."""
    return read_table(spark, data_dir, "taxi_zones")

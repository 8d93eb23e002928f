"""Reading the weather lake.

Two layouts are supported:

* the partitioned lake this package writes: ``p_year=/p_month=/p_day=/p_hour=/p_minute=``
  folders, one per snapshot, pruned by partition filters;
* a positional lake ``<root>/<dataset>/<version>/YYYY/MM/DD/HH/mm/weather_data.parquet``
  whose folder names carry no keys, read through a path glob. Every part is
  zero-padded, and any part left as ``None`` matches all values.

Snapshot times stored as Parquet nanosecond timestamps cannot be inferred by
Spark; they are read as epoch-nanosecond longs with a declared schema and
converted explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stationlake.functions.time import nanos_to_timestamp
from stationlake.sources.schemas import OBSERVATION_SCHEMA

LAKE_PARTITIONS = ("p_year", "p_month", "p_day", "p_hour", "p_minute")
# Dataset and version folders of the feed in the positional lake layout.
DATASET = "Actuele10mindataKNMIstations"
VERSION = "2"


def read_lake(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
              day: int | None = None, hour: int | None = None, minute: int | None = None) -> DataFrame:
    """Observation rows of one time slice of the partitioned lake; ``None`` parts match everything."""
    df = spark.read.schema(lake_schema()).parquet(root)
    for name, value in zip(LAKE_PARTITIONS, (year, month, day, hour, minute)):
        if value is not None:
            df = df.where(F.col(name) == value)
    return df


def read_nanos_lake(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """A time slice of a partitioned lake whose ``datetime`` is stored as epoch nanoseconds (long)."""
    rows = spark.read.schema(lake_schema(nanos_schema())).parquet(root)
    for name, value in zip(LAKE_PARTITIONS, (year, month)):
        if value is not None:
            rows = rows.where(F.col(name) == value)
    return rows.withColumn("datetime", nanos_to_timestamp("datetime"))


def lake_schema(rows: StructType = OBSERVATION_SCHEMA) -> StructType:
    """The columns of ``rows`` plus the integer partition columns of the partitioned lake."""
    return StructType(rows.fields + [StructField(p, IntegerType()) for p in LAKE_PARTITIONS])


def slice_of(run_time) -> dict:
    """The lake slice selectors (UTC year, month, day, hour) of a scheduled run's logical time."""
    return {"year": run_time.year, "month": run_time.month, "day": run_time.day, "hour": run_time.hour}


def positional_glob(root: str, year: int | None = None, month: int | None = None, day: int | None = None,
                    hour: int | None = None, minute: int | None = None, dataset: str = DATASET,
                    version: str = VERSION, file_name: str = "weather_data.parquet") -> str:
    """Path glob of a positional-lake slice; every given part is zero-padded."""
    parts = []
    for value, width in ((year, 4), (month, 2), (day, 2), (hour, 2), (minute, 2)):
        parts.append("*" if value is None else f"{int(value):0{width}d}")
    return "/".join([root.rstrip("/"), dataset, version, *parts, file_name])


def nanos_schema(nanos_columns: tuple[str, ...] = ("time", "datetime")) -> StructType:
    """The observation schema with the given time columns declared as epoch-nanosecond longs."""
    return StructType(
        [StructField(f.name, LongType()) if f.name in nanos_columns else f for f in OBSERVATION_SCHEMA.fields]
    )


def read_positional_slice(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
                          day: int | None = None, hour: int | None = None, minute: int | None = None,
                          datetime_unit: str = "ns", **layout) -> DataFrame:
    """Observation rows of a positional-lake slice, with ``datetime`` as a UTC ``TIMESTAMP_NTZ``.

    ``datetime_unit`` names how the lake stores ``datetime``: ``"ns"`` for
    nanosecond timestamps (read as longs), ``"us"`` for microsecond ones.
    """
    glob = positional_glob(root, year, month, day, hour, minute, **layout)
    if datetime_unit == "ns":
        raw = spark.read.schema(nanos_schema()).parquet(glob)
        return raw.withColumn("datetime", nanos_to_timestamp("datetime"))
    if datetime_unit == "us":
        return spark.read.schema(OBSERVATION_SCHEMA).parquet(glob)
    raise ValueError(f"unknown datetime unit {datetime_unit!r}")


def read_positional_month(spark: SparkSession, root: str, year: int, month: int, **kwargs) -> DataFrame:
    """Every snapshot of one month of a positional lake."""
    return read_positional_slice(spark, root, year, month, **kwargs)

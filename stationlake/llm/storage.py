"""Reading input tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import run_scoped_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: lost executors cost no recomputation, and later reads see one fixed
    version of the rows.
    """
    path = run_scoped_path(df.sparkSession, "llm", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_remainder(key: str, divisor: int):
    """CRC-32 of the key written as text, modulo ``divisor``: a repeatable split of the rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor

"""CSV sources: monthly trip files and the zone lookup.

Files with different headers must not share one scan: a multi-file CSV scan
binds columns by position. Each file is therefore read on its own with its
header deciding the names, and the per-file frames are stacked by column name.
Quotes inside quoted fields are escaped by doubling them, and a quoted field
may span lines.
Gzip files are not splittable, so each file is one task; many files read in
parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources.schemas import TAXI_ZONE_SCHEMA


def _file_name(level: int = -1) -> F.Column:
    """The last path part of each row's file (``level=-2`` gives its folder)."""
    return F.element_at(F.split(F.col("_metadata.file_path"), "/"), level)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping repeats and null-filling missing columns."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_csv_text(spark: SparkSession, paths: Sequence[str], source_column: str = "source_file",
                  name_level: int = -1) -> DataFrame:
    """Each CSV file read as text columns named by its own header, stacked by name, with its file name.

    ``name_level=-2`` names rows by the folder holding the file, for datasets
    written as a folder per month.
    """
    frames = [
        spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(p)
        .withColumn(source_column, _file_name(name_level))
        for p in paths
    ]
    stacked = union_by_name(frames)
    return stacked.select(source_column, *[c for c in stacked.columns if c != source_column])


def read_csv_inferred(spark: SparkSession, paths: Sequence[str], source_column: str = "source_file",
                      name_level: int = -1) -> DataFrame:
    """Each CSV file with types inferred from its own content, stacked by name.

    Where files disagree on a column's type, the stacked column takes the wider
    type (for example ``int`` and ``double`` give ``double``).
    """
    frames = [
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("inferSchema", True).csv(p)
        .withColumn(source_column, _file_name(name_level))
        for p in paths
    ]
    stacked = union_by_name(frames)
    return stacked.select(source_column, *[c for c in stacked.columns if c != source_column])


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The taxi zone lookup CSV with its declared types."""
    return spark.read.options(header=True, multiLine=True, quote='"', escape='"').schema(TAXI_ZONE_SCHEMA).csv(path)

"""Feed files stored as files: listing them and reading their payloads on executors.

The listing uses the ``binaryFile`` source without touching file contents, so
it scales with the number of files, not their size. Payloads are read by the
executors and decoded by a caller-supplied function inside ``mapInPandas``,
which turns each file's bytes into one snapshot-grid row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources.schemas import SNAPSHOT_GRID_SCHEMA


def file_listing(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per file: ``filename``, ``size``, ``created`` (modification time), ``path``.

    Only file metadata is read; contents are not touched.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).drop("content")
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("filename"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("created"),
        F.col("path"),
    )


def read_payloads(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """File names, modification times, paths and contents of the matching files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("filename"),
        F.col("modificationTime").cast("timestamp_ntz").alias("created"),
        "path",
        "content",
    )


def decode_grids(payloads: DataFrame, decoder: Callable[[bytes], dict | list]) -> DataFrame:
    """Snapshot-grid rows from file payloads.

    ``decoder`` maps a file's bytes to a dict of the grid's columns, or to a list
    of such dicts when one file holds several deliveries. ``filename`` and
    ``created`` come from the grid when it carries them, else from the file.
    """
    names = SNAPSHOT_GRID_SCHEMA.fieldNames()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for filename, created, content in zip(batch["filename"], batch["created"], batch["content"]):
                decoded = decoder(bytes(content))
                for grid in decoded if isinstance(decoded, list) else [decoded]:
                    grid = dict(grid)
                    grid.setdefault("filename", filename)
                    grid.setdefault("created", created)
                    rows.append({n: grid.get(n) for n in names})
            yield pd.DataFrame(rows, columns=names)

    return payloads.mapInPandas(decode, SNAPSHOT_GRID_SCHEMA)

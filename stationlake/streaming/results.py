"""Keeping a complete, updatable result table from a streaming aggregation.

The aggregation runs in ``complete`` output mode, so Spark's state store holds
one row per group and every micro-batch emits the whole current result; the
batch replaces the result table. The checkpoint lets a restarted query resume
with its state and file log, so rows are neither lost nor counted twice.
No watermark is set: a late row for an old group still updates it, and the state
stays bounded by the number of groups, not rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stationlake.session import shared_dir


# Bumped whenever a stream's aggregation changes, so old state is never resumed by new code.
STATE_VERSION = "v4"


def stream_home(spark: SparkSession, name: str, source: str) -> str:
    """Stable folder for a stream's checkpoint and result, keyed by job name, state version and source path."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/stationlake/streams/{name}/{STATE_VERSION}/{digest}"


def run_to_result(aggregated: DataFrame, result_path: str, checkpoint: str, name: str) -> None:
    """Run a streaming aggregation over everything available now, replacing the result table per batch."""

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        aggregated.writeStream.queryName(f"{name}_{abs(hash(checkpoint)) % 10_000_000}")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_result)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_result(spark: SparkSession, result_path: str, schema) -> DataFrame:
    """The current result table at ``result_path``."""
    return spark.read.schema(schema).parquet(result_path)

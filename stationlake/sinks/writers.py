"""Writers.

Every writer replaces only what it owns: a Parquet dataset at a target URI, one
catalog table, or the lake partitions present in the written rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def replace_parquet(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a Parquet dataset at ``target`` (any Hadoop file-system URI), replacing earlier output.

    The files are written straight from the executors; nothing is staged locally.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def write_partitions(df: DataFrame, target: str, partition_by: Sequence[str]) -> str:
    """Replace only the partitions present in ``df`` under ``target``; others stay untouched."""
    spark = df.sparkSession
    with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(target)
        )
    return target


def _ensure_database(spark: SparkSession, table: str) -> None:
    if "." in table:
        database = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of catalog table ``table``: ``stationlake/tables/<database>.db/<name>`` under the shared folder.

    Tables are external tables at a fixed place on shared storage, so a new
    session (with a fresh catalog) finds and replaces the same data instead of
    failing on a managed table's leftover folder.
    """
    from stationlake.session import shared_dir

    database, name = table.rsplit(".", 1) if "." in table else ("default", table)
    return f"{shared_dir(spark)}/stationlake/tables/{database}.db/{name}"


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                  options: dict | None = None, path: str | None = None) -> str:
    """Create or replace the catalog table ``table`` (``schema.name``) with the rows of ``df``."""
    spark = df.sparkSession
    _ensure_database(spark, table)
    writer = (
        df.write.format(fmt).mode("overwrite").options(**(options or {}))
        .option("path", path or table_location(spark, table))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return table


def _attach_existing(spark: SparkSession, table: str, path: str, fmt: str, partitioned: bool) -> bool:
    """Register data already stored at ``path`` as ``table``; False when there is none."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return False
    spark.catalog.createTable(table, path=path, source=fmt)
    if partitioned:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return True


def append_table(df: DataFrame, table: str, fmt: str = "parquet", path: str | None = None) -> str:
    """Append ``df`` to the catalog table ``table``, creating it when missing (no de-duplication)."""
    spark = df.sparkSession
    _ensure_database(spark, table)
    location = path or table_location(spark, table)
    df.write.format(fmt).mode("append").option("path", location).saveAsTable(table)
    return table


def overwrite_table_partitions(df: DataFrame, table: str, partition_by: Sequence[str], path: str | None = None) -> str:
    """Replace only the partitions of catalog table ``table`` present in ``df``; create it when missing."""
    spark = df.sparkSession
    _ensure_database(spark, table)
    location = path or table_location(spark, table)
    if not spark.catalog.tableExists(table) and not _attach_existing(spark, table, location, "parquet", True):
        df.write.format("parquet").partitionBy(*partition_by).option("path", location).saveAsTable(table)
        return table
    columns = spark.table(table).columns
    with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*columns).write.mode("overwrite").insertInto(table)
    return table


def empty_partitions(rows: DataFrame, table: str, column: str, values: Sequence) -> None:
    """Leave no row in the partitions ``values`` of a catalog table, or of a dataset if ``table`` is a path.

    ``rows`` is any DataFrame with the table's columns.
    """
    spark = rows.sparkSession
    for value in values:
        if "/" in table:
            replace_parquet(rows.drop(column).limit(0), f"{table.rstrip('/')}/{column}={value}")
        else:
            names = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != column)
            spark.sql(f"INSERT OVERWRITE {table} PARTITION (`{column}` = '{value}') SELECT {names} FROM {{rows}} LIMIT 0",
                      rows=rows)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> str:
    """Replace the schema-qualified table ``table`` of the database at ``url``; no index column is written."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})
    return table


def publish_view(spark: SparkSession, name: str, sql: str, temporary: bool = True) -> str:
    """Store ``sql`` as a view ``name`` (temporary, or permanent in the catalog)."""
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {name} AS {sql}")
    return name

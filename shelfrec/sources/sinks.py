"""Parquet sinks with explicit write modes.

Every writer returns the table read back from storage, so callers continue
from the persisted copy: this cuts lineage and guarantees that what the caller
sees is exactly what was committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    ``overwrite`` replaces earlier output (a rerun leaves each row once);
    ``errorifexists`` refuses to touch an existing table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_new_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table that must not exist yet."""
    return write_parquet(df, path, mode="errorifexists", partition_by=partition_by)


def write_bucketed(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write a new table at ``path`` in one bucket for each shuffle partition, by ``column``.

    Joins and groups by this column then need no shuffle of the table. Buckets are known to
    the catalog only, so the frame comes from an entry there, which is dropped again; the
    files stay.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, column).write.mode("errorifexists").option("path", path).bucketBy(buckets, column).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it.

    Every version has its own folder, so frames that read an earlier one stay
    valid, and a stopped write leaves the last complete version in place. Old
    versions stay until the owner of the folder clears them.
    """
    version = f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return write_new_parquet(df, version, partition_by)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version at ``path``, if there is one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return max((str(status.getPath().getParent()) for status in found or []), default=None)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))

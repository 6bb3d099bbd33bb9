"""Input loading and persisted intermediate tables shared by the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shelfrec.operators.splitting import split_ratings
from shelfrec.session import dataset_name, output_dir
from shelfrec.sources.sinks import latest_version, publish_table
from shelfrec.sources.tables import read_table, table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def input_key(spark: SparkSession, data_dir: str, names: list[str], contents: bool = True) -> str:
    """A key for derived tables: the folder name plus a digest of the inputs'
    location, size and modification time, so a changed input never reuses a
    stale derived table. Without ``contents`` only the location counts, as for
    streams that must go on where they stopped when their input has grown."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.md5()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        qualified = fs.makeQualified(path)
        if not contents:
            digest.update(qualified.toString().encode())
            continue
        summary = fs.getContentSummary(qualified)
        status = fs.getFileStatus(qualified)
        digest.update(f"{qualified.toString()}|{summary.getLength()}|{status.getModificationTime()}".encode())
    return f"{dataset_name(data_dir)}-{digest.hexdigest()[:12]}"


def derived_path(spark: SparkSession, data_dir: str, names: list[str], *parts: str) -> str:
    return output_dir(spark, input_key(spark, data_dir, names), *parts)


# bump when the split rules change, so a stored split is never reused stale
SPLIT_VERSION = 1


def split_path(spark: SparkSession, data_dir: str, seed: int) -> str:
    return derived_path(spark, data_dir, ["interactions"], "splits", f"v{SPLIT_VERSION}_seed_{seed}")


def write_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Compute the train / val / test split and write it partitioned by split."""
    split = split_ratings(load(spark, data_dir, "interactions"), seed)
    return publish_table(split, split_path(spark, data_dir, seed), partition_by=["split"]).select(
        "user_id", "book_id", "rating", "split"
    )


def saved_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The split table for this input and seed, written once and then reused.

    Every model, evaluation and report reads the same persisted split, so all
    of them see identical cohorts and lineage stays short.
    """
    path = latest_version(spark, split_path(spark, data_dir, seed))
    if path:
        return spark.read.parquet(path).select("user_id", "book_id", "rating", "split")
    return write_split(spark, data_dir, seed)


def split_rows(spark: SparkSession, data_dir: str, split: str, seed: int = 42) -> DataFrame:
    """Rows of one split; the filter prunes the other partitions."""
    from pyspark.sql import functions as F

    return saved_split(spark, data_dir, seed).where(F.col("split") == split)

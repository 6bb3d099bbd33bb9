"""Writing and reading files of any binary format through Spark's own file access.

Spark's text writer puts the bytes of each row into a file unchanged, followed by
a separator. So binary files get Spark's commit protocol, which keeps the output
of retried and speculative tasks apart, and reach any storage that Spark can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(contents: DataFrame, path: str, separator: str = "\n", one_per_row: bool = True,
                compression: str = "none") -> None:
    """Write the only column of ``contents``, binary or string, to new files below ``path``.

    Every row is followed by ``separator``, in a file of its own or, with
    ``one_per_row`` off, in one file for each partition.
    """
    writer = contents.select(F.col(contents.columns[0]).cast("string").alias("value")).write
    if one_per_row:
        writer = writer.option("maxRecordsPerFile", 1)
    writer.option("lineSep", separator).option("compression", compression).mode("errorifexists").text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (path, content) of all files below ``path``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")

"""Shared steps of the text operators: input columns and written intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfrec.session import output_dir
from shelfrec.sources.sinks import write_new_parquet


class Workspace:
    """A fresh folder of intermediate tables below the shared output folder.

    Writing an intermediate table and reading it back cuts lineage: a lost
    executor costs the tasks of one step, never a rerun of the steps before.
    Results are read lazily from these tables, so the folder stays until its
    owner clears the shared folder.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.path = output_dir(spark, "llm", f"{job}-{uuid.uuid4().hex}")

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        return write_new_parquet(frame, f"{self.path}/{name}")


def fresh_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it in any case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

"""The shelf change feed: reading, normalising and resolving events.

Rules shared by the streaming and batch jobs:

* deliveries with the same event_id are one event (a retried delivery repeats
  the id and values with a later received_at);
* actions are compared after trimming white space and lower-casing;
* for a (user_id, book_id) pair the winning event has the latest event_time,
  ties broken by the larger event_id. This rule is commutative and
  idempotent, so applying events in any order, or twice, gives one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.sources.tables import SHELF_EVENTS

EVENT_COLUMNS = [f.name for f in SHELF_EVENTS.fields]
STATE_VALUES = ["action", "is_read", "rating", "is_reviewed", "event_time", "event_id"]


def normalised_action(action: Column) -> Column:
    return F.lower(F.regexp_replace(action, r"^\s+|\s+$", ""))


def normalise(events: DataFrame) -> DataFrame:
    return events.withColumn("action", normalised_action(F.col("action")))


def read_feed_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                     max_bytes_per_trigger: int = 200 << 30) -> DataFrame:
    """The feed folder as a stream with the fixed event schema.

    A batch takes waiting files up to ``max_bytes_per_trigger``; ``file_glob``
    narrows the folder to the feed's files.
    """
    reader = spark.readStream.schema(SHELF_EVENTS).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(feed_dir)


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the earliest received_at."""
    ordered = F.struct(*[F.col(c) for c in ["received_at"] + [c for c in EVENT_COLUMNS if c != "received_at"]])
    best = events.groupBy("event_id").agg(F.min(ordered).alias("e"))
    return best.select(*[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS])


def winning_events(events: DataFrame) -> DataFrame:
    """Per (user_id, book_id), the event with the latest (event_time, event_id):
    user_id, book_id, action, is_read, rating, is_reviewed, event_time, event_id."""
    key = F.struct("event_time", "event_id")
    state = F.struct(*[F.col(c) for c in STATE_VALUES])
    best = events.groupBy("user_id", "book_id").agg(F.max_by(state, key).alias("s"))
    return best.select("user_id", "book_id", *[F.col(f"s.{c}").alias(c) for c in STATE_VALUES])


def shelf_rows(winners: DataFrame) -> DataFrame:
    """Current shelf rows from winning events: a 'remove' winner leaves no row."""
    return winners.where(F.col("action") != "remove").select(
        "user_id", "book_id", "is_read", "rating", "is_reviewed",
        F.col("event_time").alias("updated_at"), "event_id",
    )

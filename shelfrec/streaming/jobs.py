"""Streaming jobs: event ingest, shelf state upsert, windowed activity.

Every job runs a Structured Streaming query with a checkpoint location, so a
stopped job resumes from its last committed batch. Sinks are exactly-once:
``foreachBatch`` writers key their output by batch id and overwrite it when
a batch is replayed, and the file sink commits through its own log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrec.functions.dates import utc_date, utc_midnight
from shelfrec.operators.topk import rank_within
from shelfrec.sources.sinks import path_exists
from shelfrec.sources.tables import SHELF_EVENTS
from shelfrec.streaming.feed import (
    EVENT_COLUMNS,
    STATE_VALUES,
    first_deliveries,
    normalise,
    shelf_rows,
    winning_events,
)

LATENESS = "8 days"
EVENTS_TABLE = T.StructType([*SHELF_EVENTS.fields, T.StructField("batch_id", T.LongType())])
STATE_TABLE = T.StructType([f for f in SHELF_EVENTS.fields if f.name in ("user_id", "book_id", *STATE_VALUES)])
TOP_TABLE = "event_date date, rank int, book_id long, n_adds long, batch_id long"


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# -- event ingest -------------------------------------------------------------


def ingest_events(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Append each distinct event once to ``out_dir/events`` and return the table.

    Within a batch the earliest delivery of an event wins; events already
    written by an earlier batch are dropped (a retry can arrive much later).
    Each batch writes its own ``batch_id=N`` folder, replaced if the batch is
    replayed after a failure, so no event is lost or doubled.
    """
    spark = stream.sparkSession
    table = f"{out_dir}/events"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(normalise(batch))
        if path_exists(spark, table):
            # the schema is given, as a stopped first batch leaves no files to take it from
            seen = spark.read.schema(EVENTS_TABLE).parquet(table).where(F.col("batch_id") < batch_id).select("event_id")
            keys = fresh.select("event_id")
            # look up only this batch's ids in the history
            seen = seen.join(keys, "event_id", "left_semi")
            fresh = fresh.join(seen, "event_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    _run(query)
    return read_events(spark, out_dir)


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    table = f"{out_dir}/events"
    if not path_exists(spark, table):
        return spark.createDataFrame([], SHELF_EVENTS)
    return spark.read.schema(EVENTS_TABLE).parquet(table).select(*EVENT_COLUMNS)


# -- shelf state ----------------------------------------------------------------


def _state_versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids whose version of the state is complete, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/after-batch-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getParent().getName().rsplit("-", 1)[1]) for s in fs.globStatus(pattern) or [])


def upsert_shelf_state(stream: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Merge each batch into a state table keyed by (user_id, book_id).

    The table keeps the winning event per pair, including 'remove' winners as
    tombstones, so an older event arriving later can never restore a removed
    book. Each batch merges into the version that the batch before completed and
    writes a new one, so a stop at any moment leaves a whole table, and a replayed
    batch gives the same version again. Older versions stay for readers that are
    still open, until the owner of the folder clears them.
    """
    spark = stream.sparkSession
    table = f"{state_dir}/state"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merged = winning_events(first_deliveries(normalise(batch)))
        earlier = [version for version in _state_versions(spark, table) if version < batch_id]
        if earlier:
            current = spark.read.schema(STATE_TABLE).parquet(f"{table}/after-batch-{earlier[-1]}")
            merged = winning_events(current.unionByName(merged))
        merged.write.mode("overwrite").parquet(f"{table}/after-batch-{batch_id}")

    query = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    _run(query)
    return read_shelf_state(spark, state_dir)


def read_shelf_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Shelves of the newest complete version of the state."""
    versions = _state_versions(spark, f"{state_dir}/state")
    if not versions:
        return shelf_rows(spark.createDataFrame([], STATE_TABLE))
    return shelf_rows(spark.read.schema(STATE_TABLE).parquet(f"{state_dir}/state/after-batch-{versions[-1]}"))


# -- windowed activity ------------------------------------------------------------


def _hourly_aggregate(events: DataFrame) -> DataFrame:
    rated = F.col("rating") > 0
    return events.groupBy(F.window("event_time", "1 hour").alias("w"), "action").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(rated, 1)).alias("n_rated"),
        F.avg(F.when(rated, F.col("rating"))).alias("avg_rating"),
    ).select(F.col("w.start").alias("window_start"), "action", "n_events", "n_rated", "avg_rating")


def hourly_activity(events: DataFrame, events_table: DataFrame, out_dir: str, checkpoint: str,
                    lateness: str = LATENESS) -> DataFrame:
    """Shelf changes per event-time hour and action.

    ``events`` streams the deduplicated, normalised events table written by
    ``ingest_events``; ``events_table`` is the same table read as a batch.
    The stream counts events per window with a watermark of ``lateness`` and
    appends each window once, when event time has passed its end by
    ``lateness``. At the end of input the windows still open are finalised
    from ``events_table``: the result is the emitted windows plus those, which
    equals a batch count of the feed.
    """
    spark = events.sparkSession
    sink = f"{out_dir}/hourly"
    query = (
        _hourly_aggregate(events.withWatermark("event_time", lateness))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _with_open_windows(spark, sink, events_table, "1 hour", _hourly_aggregate)


def _with_open_windows(spark: SparkSession, sink: str, events: DataFrame, width: str, aggregate) -> DataFrame:
    emitted = spark.read.parquet(sink) if path_exists(spark, f"{sink}/_spark_metadata") else None
    if emitted is None:
        return aggregate(events)
    last = emitted.select(F.max("window_start")).scalar()
    tail_events = events.where(
        F.col("event_time") >= F.coalesce(last, F.lit("0001-01-01").cast("timestamp")) + F.expr(f"interval {width}")
    )
    tail = aggregate(tail_events).where(F.col("window_start") > F.coalesce(last, F.lit("0001-01-01").cast("timestamp")))
    return emitted.unionByName(tail)


def _daily_add_counts(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("action") == "add")
        .groupBy(F.window("event_time", "1 day").alias("w"), "book_id")
        .agg(F.count(F.lit(1)).alias("n_adds"))
        .select(F.col("w.start").alias("window_start"), "book_id", "n_adds")
    )


def _top_books(counts: DataFrame, n: int) -> DataFrame:
    ranked = rank_within(counts, "window_start", "n_adds", "book_id", n, "rank")
    return ranked.select(
        utc_date(F.col("window_start")).alias("event_date"), F.col("rank").cast("int"), "book_id", "n_adds"
    )


def daily_top_books(events: DataFrame, events_table: DataFrame, out_dir: str, checkpoint: str,
                    n: int = 10, lateness: str = LATENESS) -> DataFrame:
    """The ``n`` books added most often per event-time day (ties by smaller id).

    ``events`` streams the deduplicated events table. A day is final once
    event time has passed its end by ``lateness``; each batch ranks the days
    it finalises and writes them under its batch id. At the end of input the
    days still open are ranked from ``events_table``.
    """
    spark = events.sparkSession
    sink = f"{out_dir}/daily_top"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a batch holds every (day, book) count of the days it finalises
        _top_books(batch, n).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        _daily_add_counts(events.withWatermark("event_time", lateness))
        .writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    epoch = F.lit("0001-01-01").cast("timestamp")
    emitted = None
    floor = epoch
    if path_exists(spark, sink):
        emitted = spark.read.schema(TOP_TABLE).parquet(sink).select("event_date", "rank", "book_id", "n_adds")
        floor = F.coalesce(utc_midnight(emitted.select(F.max("event_date")).scalar()), epoch)
    tail = _daily_add_counts(events_table.where(F.col("event_time") >= floor + F.expr("interval 1 day")))
    tail = _top_books(tail.where(F.col("window_start") > floor), n)
    return tail if emitted is None else emitted.unionByName(tail)


def read_events_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated events table written by ``ingest_events``, as a stream.

    A run takes all waiting files as one batch. The files of an ingested batch are
    cut by event_id and each spans its whole period, so taking them one by one
    would move the watermark to the end and drop the rest as late.
    """
    return spark.readStream.schema(SHELF_EVENTS).parquet(f"{out_dir}/events")

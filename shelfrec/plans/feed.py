"""Jobs over the shelf change feed: streaming ingest, state and activity,
plus batch reconstructions and lateness profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.functions.dates import utc_date
from shelfrec.plans.common import input_key, load
from shelfrec.session import output_dir
from shelfrec.sources.tables import table_path
from shelfrec.streaming import feed, jobs

FEED_TABLE = "shelf_events"
AS_OF = "2026-02-15 00:00:00+00:00"
LATE_SECONDS = 3600


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table's files as a stream, whether it is one file or a folder of parts."""
    path = table_path(data_dir, FEED_TABLE)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(location).isDirectory():
        return feed.read_feed_stream(spark, path)
    folder, name = path.rsplit("/", 1)
    return feed.read_feed_stream(spark, folder, file_glob=name)


# bump when a streaming query's shape changes: a checkpoint only resumes the
# query that wrote it
QUERY_VERSION = 3


def _paths(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    # keyed by the feed's location alone: new data continues the stream
    key = input_key(spark, data_dir, [FEED_TABLE], contents=False)
    base = output_dir(spark, key, "feed", f"{job}_v{QUERY_VERSION}")
    return f"{base}/out", f"{base}/checkpoint"


def _ingested(spark: SparkSession, data_dir: str) -> str:
    """Bring the deduplicated events table up to date; return its folder."""
    out, ckpt = _paths(spark, data_dir, "events")
    jobs.ingest_events(_feed_stream(spark, data_dir), out, ckpt)
    return out


def shelf_events_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events with normalised actions, appended by a restartable stream."""
    return jobs.read_events(spark, _ingested(spark, data_dir))


def shelf_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shelves, merged batch by batch into a state table from the
    stream of deduplicated events."""
    events = _ingested(spark, data_dir)
    out, ckpt = _paths(spark, data_dir, "shelf_state")
    return jobs.upsert_shelf_state(jobs.read_events_stream(spark, events), out, ckpt)


def shelf_state_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Shelves as the feed knew them at ``as_of`` (deliveries received by then)."""
    events = load(spark, data_dir, FEED_TABLE).where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    return feed.shelf_rows(feed.winning_events(feed.first_deliveries(feed.normalise(events))))


def late_event_report(spark: SparkSession, data_dir: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per event-time date: n_events, n_late (delay over ``late_seconds``),
    max_delay_seconds, counting each event at its first delivery."""
    events = feed.first_deliveries(load(spark, data_dir, FEED_TABLE))
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        events.withColumn("delay", delay)
        .groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(F.col("delay") > late_seconds, 1)).alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def hourly_shelf_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _ingested(spark, data_dir)
    out, ckpt = _paths(spark, data_dir, "hourly")
    return jobs.hourly_activity(jobs.read_events_stream(spark, events), jobs.read_events(spark, events), out, ckpt)


def daily_top_books_stream(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    events = _ingested(spark, data_dir)
    out, ckpt = _paths(spark, data_dir, "daily_top")
    return jobs.daily_top_books(jobs.read_events_stream(spark, events), jobs.read_events(spark, events), out, ckpt, n)


# Reference SQL (DuckDB, input tables as views) stating what the jobs return.

_FIRST_DELIVERIES = """
first AS (
  SELECT event_id, user_id, book_id, lower(trim(action, ' \t\n\r')) AS action, is_read, rating, is_reviewed,
         event_time, received_at
  FROM shelf_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""

DISTINCT_EVENTS_SQL = f"WITH {_FIRST_DELIVERIES} SELECT * FROM first"


def _shelf_sql(where: str) -> str:
    return f"""
WITH e AS (
  SELECT event_id, user_id, book_id, lower(trim(action, ' \t\n\r')) AS action, is_read, rating,
         is_reviewed, event_time
  FROM shelf_events {where}
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
w AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY user_id, book_id
                                                 ORDER BY event_time DESC, event_id DESC) = 1)
SELECT user_id, book_id, is_read, rating, is_reviewed, event_time AS updated_at, event_id
FROM w WHERE action <> 'remove'
"""


CURRENT_SHELVES_SQL = _shelf_sql("")
SHELVES_AS_OF_SQL = _shelf_sql(f"WHERE received_at <= TIMESTAMPTZ '{AS_OF}'")

LATENESS_BY_DAY_SQL = f"""
WITH {_FIRST_DELIVERIES}
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS n_late,
       MAX((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM first GROUP BY 1
"""

HOURLY_ACTIVITY_SQL = f"""
WITH {_FIRST_DELIVERIES}
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, action, COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE rating > 0) AS n_rated, avg(rating) FILTER (WHERE rating > 0) AS avg_rating
FROM first GROUP BY 1, 2
"""

DAILY_TOP_ADDED_SQL = f"""
WITH {_FIRST_DELIVERIES},
c AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, book_id, COUNT(*) AS n_adds
      FROM first WHERE action = 'add' GROUP BY 1, 2)
SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY n_adds DESC, book_id) AS INTEGER) AS rank,
       book_id, n_adds
FROM c QUALIFY rank <= 10
"""

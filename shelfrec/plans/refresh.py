"""Bringing the interaction log up to date from exports and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.plans.common import derived_path, load
from shelfrec.plans.prepare import PARSED_EXPORT_LINES_SQL
from shelfrec.sources.csv_export import parse_export_lines
from shelfrec.sources.sinks import publish_table
from shelfrec.streaming import feed

LOG_COLUMNS = ["user_id", "book_id", "is_read", "rating", "is_reviewed"]


def apply_feed(log: DataFrame, events: DataFrame) -> DataFrame:
    """``log`` with the shelf state that ``events`` leave for each pair of reader and book.

    Rows of pairs that the feed doesn't know stay as they are, repeats and nulls
    included. All rows of a pair that it knows give way to one row, or to none if the
    book was removed, so applying the same events again changes nothing.
    """
    winners = feed.winning_events(feed.first_deliveries(feed.normalise(events)))
    untouched = log.join(winners.select("user_id", "book_id"), ["user_id", "book_id"], "left_anti")
    return untouched.select(LOG_COLUMNS).unionByName(feed.shelf_rows(winners).select(LOG_COLUMNS))


def refresh_interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with newer export lines added and the change feed applied, as its own table."""
    exported = parse_export_lines(load(spark, data_dir, "interaction_csv")).select(
        F.col("user_id").cast("long"), F.col("book_id").cast("long"), "is_read", "rating", "is_reviewed"
    )
    log = load(spark, data_dir, "interactions").select(LOG_COLUMNS).unionByName(exported)
    out = derived_path(spark, data_dir, ["interactions", "interaction_csv", "shelf_events"], "refreshed_log")
    return publish_table(apply_feed(log, load(spark, data_dir, "shelf_events")), out)


# Reference SQL (DuckDB, input tables as views) stating what the job returns.

REFRESHED_LOG_SQL = f"""
WITH base AS (
  SELECT user_id, book_id, is_read, rating, is_reviewed FROM interactions
  UNION ALL
  SELECT user_id, book_id, is_read, rating, is_reviewed FROM ({PARSED_EXPORT_LINES_SQL})
),
events AS (
  SELECT *, lower(trim(action, ' \t\n\r')) AS kind FROM shelf_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
winners AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT * FROM base b
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.user_id = b.user_id AND w.book_id = b.book_id)
UNION ALL
SELECT user_id, book_id, is_read, rating, is_reviewed FROM winners WHERE kind <> 'remove'
"""

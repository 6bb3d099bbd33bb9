"""Streaming jobs: batch cuts and restarts do not change the final tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfrec.plans import feed as feed_jobs
from shelfrec.streaming import feed, jobs
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def feed_parts(spark, sf0001, tmp_path_factory):
    """The small feed cut into four files in received_at order."""
    events = spark.read.parquet(os.path.join(sf0001, "shelf_events.parquet"))
    folder = str(tmp_path_factory.mktemp("feed"))
    bounds = events.select(F.percentile_approx("received_at", [0.25, 0.5, 0.75]).alias("b")).first()["b"]
    edges = [None, *bounds, None]
    for i in range(4):
        part = events
        if edges[i] is not None:
            part = part.where(F.col("received_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("received_at") <= F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(folder, "staging", f"p{i}"))
    return events, folder


def _publish(spark, folder, i):
    """Move part i into the watched folder as one file."""
    src_dir = os.path.join(folder, "staging", f"p{i}")
    name = next(f for f in os.listdir(src_dir) if f.endswith(".parquet"))
    os.makedirs(os.path.join(folder, "feed"), exist_ok=True)
    os.link(os.path.join(src_dir, name), os.path.join(folder, "feed", f"part-{i}.parquet"))


def test_ingest_and_upsert_survive_restarts(spark, feed_parts, scratch):
    events, folder = feed_parts
    out, state = os.path.join(scratch, "events"), os.path.join(scratch, "state")
    for i in range(4):
        _publish(spark, folder, i)
        stream = feed.read_feed_stream(spark, os.path.join(folder, "feed"))
        ingested = jobs.ingest_events(stream, out, os.path.join(scratch, "ck1"))
        stream = feed.read_feed_stream(spark, os.path.join(folder, "feed"))
        shelves = jobs.upsert_shelf_state(stream, state, os.path.join(scratch, "ck2"))
    expected_events = feed.first_deliveries(feed.normalise(events))
    assert_same_rows(ingested.select(*expected_events.columns), expected_events.toPandas())
    assert ingested.count() == events.select("event_id").distinct().count()
    expected_shelves = feed.shelf_rows(feed.winning_events(feed.first_deliveries(feed.normalise(events))))
    assert_same_rows(shelves, expected_shelves.toPandas())


def test_windowed_jobs_equal_batch_counts(spark, feed_parts, scratch):
    events, folder = feed_parts
    for i in range(4):
        _publish_once(spark, folder, i)
    silver = os.path.join(scratch, "events")
    stream = feed.read_feed_stream(spark, os.path.join(folder, "feed"))
    table = jobs.ingest_events(stream, silver, os.path.join(scratch, "ck0"))
    hourly = jobs.hourly_activity(
        jobs.read_events_stream(spark, silver), table, os.path.join(scratch, "h"), os.path.join(scratch, "ckh")
    )
    expected = jobs._hourly_aggregate(feed.first_deliveries(feed.normalise(events)))
    assert_same_rows(hourly, expected.toPandas())
    top = jobs.daily_top_books(
        jobs.read_events_stream(spark, silver), table, os.path.join(scratch, "d"), os.path.join(scratch, "ckd")
    )
    expected_top = jobs._top_books(jobs._daily_add_counts(feed.first_deliveries(feed.normalise(events))), 10)
    assert_same_rows(top, expected_top.toPandas())


def _publish_once(spark, folder, i):
    if not os.path.exists(os.path.join(folder, "feed", f"part-{i}.parquet")):
        _publish(spark, folder, i)


def test_a_feed_in_many_parts_equals_the_batch_results(spark, sf0001, tmp_path):
    """The feed as a folder of part files, an ingested table of several files per
    batch, and a second run after the feed has grown."""
    events = spark.read.parquet(os.path.join(sf0001, "shelf_events.parquet"))
    table = str(tmp_path / "data" / "shelf_events.parquet")
    middle = events.select(F.percentile_approx("received_at", 0.5)).first()[0]
    for late in (False, True):
        part = events.where((F.col("received_at") > F.lit(middle)) == late)
        part.repartition(4).write.mode("append").parquet(table)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results = {job: job(spark, str(tmp_path / "data")) for job in (
                feed_jobs.shelf_events_stream_ingest, feed_jobs.hourly_shelf_activity_stream,
                feed_jobs.daily_top_books_stream, feed_jobs.shelf_state_upsert)}
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    distinct = feed.first_deliveries(feed.normalise(events))
    assert len(results[feed_jobs.shelf_events_stream_ingest].inputFiles()) >= 8
    expected = {
        feed_jobs.shelf_events_stream_ingest: distinct,
        feed_jobs.hourly_shelf_activity_stream: jobs._hourly_aggregate(distinct),
        feed_jobs.daily_top_books_stream: jobs._top_books(jobs._daily_add_counts(distinct), 10),
        feed_jobs.shelf_state_upsert: feed.shelf_rows(feed.winning_events(distinct)),
    }
    for job, rows in expected.items():
        assert_same_rows(results[job].select(*rows.columns), rows.toPandas())


def test_ingest_restarts_after_a_first_batch_without_files(spark, feed_parts, scratch):
    events, folder = feed_parts
    _publish_once(spark, folder, 0)
    out = os.path.join(scratch, "events")
    # what a stop in the middle of the first write leaves behind
    os.makedirs(os.path.join(out, "events", "batch_id=0", "_temporary"))
    stream = feed.read_feed_stream(spark, os.path.join(folder, "feed"))
    assert jobs.ingest_events(stream, out, os.path.join(scratch, "ck")).count() > 0


def test_dates_are_utc_in_any_session(spark, sf0001):
    expected = {row["event_date"] for row in feed_jobs.late_event_report(spark, sf0001).collect()}
    shelves = feed_jobs.shelf_state_as_of(spark, sf0001).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert {row["event_date"] for row in feed_jobs.late_event_report(spark, sf0001).collect()} == expected
        assert feed_jobs.shelf_state_as_of(spark, sf0001).count() == shelves
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

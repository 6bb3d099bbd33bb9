"""File readers: CSV exports bind cells by position; JSON genre votes bind by name."""

from __future__ import annotations

import json
import os

from shelfrec.sources import tables
from shelfrec.sources.sinks import latest_version, path_exists, publish_table, write_new_parquet, write_parquet


def test_genre_votes_json_reads_nested_counts(spark, scratch):
    # made-up vote records, with fields in a different order and some missing
    records = [
        {"book_id": "B1", "genres": {"poetry": 2, "fiction": 2}},
        {"book_id": "B2", "genres": None},
        {"book_id": "B3", "genres": {"young_adult": 5, "children": 1}},
    ]
    with open(os.path.join(scratch, "votes.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records) + "\n")
    df = tables.read_genre_votes_json(spark, scratch)
    got = {r["book_id"]: r["genres"] for r in df.collect()}
    assert got["B1"]["fiction"] == 2 and got["B1"]["poetry"] == 2 and got["B1"]["children"] is None
    assert got["B2"] is None
    assert got["B3"]["young_adult"] == 5


def test_sinks_replace_or_refuse(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(3), path)
    assert write_parquet(spark.range(5), path).count() == 5
    fresh = os.path.join(scratch, "new")
    assert write_new_parquet(spark.range(2), fresh).count() == 2
    assert path_exists(spark, fresh)
    try:
        write_new_parquet(spark.range(2), fresh)
        raised = False
    except Exception:
        raised = True
    assert raised


def test_a_new_version_leaves_open_readers_alone(spark, scratch):
    first = publish_table(spark.range(3), f"{scratch}/table")
    second = publish_table(spark.range(5), f"{scratch}/table")
    assert first.count() == 3 and second.count() == 5
    assert spark.read.parquet(latest_version(spark, f"{scratch}/table")).count() == 5
    assert latest_version(spark, f"{scratch}/absent") is None

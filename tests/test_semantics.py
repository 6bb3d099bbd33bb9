"""Hand-sized cases for the rules the jobs must follow, on rows built here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfrec.functions.genres import dominant_genre
from shelfrec.operators import metadata, ranking, splitting, topk
from shelfrec.plans import reports


def unit(salt: str, key: int, seed: int = 42) -> float:
    return int(hashlib.md5(f"{salt}:{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def users_in(lo: float, hi: float, n: int = 1, start: int = 1000) -> list[int]:
    found, k = [], start
    while len(found) < n:
        if lo <= unit("split", k) < hi:
            found.append(k)
        k += 1
    return found


def lines_df(spark, lines):
    rows = [(i, "f.csv", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_hash_matches_documented_value(spark):
    row = spark.range(1).select(
        F.conv(F.substring(F.md5(F.lit("split:42:0")), 1, 8), 16, 10).cast("long").alias("h")
    ).first()
    assert row["h"] == 3645766817


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, book_id long, is_read int, rating int, is_reviewed int")


def test_ten_rated_rows_are_not_enough(spark):
    user = users_in(0.0, 1.0)[0]
    rows = [(user, b, 1, 4, 0) for b in range(1, 11)] + [(user, 11, 1, 0, 0)]
    assert splitting.split_ratings(_ratings(spark, rows)).count() == 0
    rows.append((user, 12, 1, 5, 0))
    assert splitting.split_ratings(_ratings(spark, rows)).count() == 11


def test_holdout_alternates_by_book_order(spark):
    val_user = users_in(0.6, 0.8)[0]
    test_user = users_in(0.8, 1.0)[0]
    rows = [(u, b, 1, 4, 0) for u in (val_user, test_user) for b in range(11, 0, -1)]
    split = splitting.split_ratings(_ratings(spark, rows).repartition(3)).collect()
    held_val = sorted(r["book_id"] for r in split if r["user_id"] == val_user and r["split"] == "val")
    held_test = sorted(r["book_id"] for r in split if r["user_id"] == test_user and r["split"] == "test")
    assert held_val == [1, 3, 5, 7, 9, 11]
    assert held_test == [2, 4, 6, 8, 10]
    assert sum(1 for r in split if r["split"] == "train") == 5 + 6


def test_repeated_rows_keep_their_multiplicity(spark):
    val_user = users_in(0.6, 0.8)[0]
    rows = [(val_user, b, 1, 4, 0) for b in range(1, 12)] + [(val_user, 5, 1, 4, 0)] * 3
    split = splitting.split_ratings(_ratings(spark, rows)).collect()
    assert len(split) == 14
    assert sum(1 for r in split if r["book_id"] == 5) == 4
    numbered = splitting.number_within_user(_ratings(spark, rows)).collect()
    assert sorted(r["rn"] for r in numbered) == list(range(1, 15))


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as of tables that are too large to be sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_a_longer_log_is_split_in_more_tasks(spark, monkeypatch, shuffled_joins):
    rows = _ratings(spark, [(u, b, 1, 3, 0) for u in range(60) for b in range(12)])
    whole = sorted(map(tuple, splitting.split_ratings(rows).collect()))
    monkeypatch.setattr(splitting, "ROWS_PER_TASK", 50)
    split = splitting.split_ratings(rows)
    assert split.rdd.getNumPartitions() == 15
    assert sorted(map(tuple, split.collect())) == whole


def test_heavy_readers_are_placed_across_blocks_of_books(spark):
    val_user = users_in(0.6, 0.8)[0]
    rows = _ratings(spark, [(val_user, b, 1, 4, 0) for b in [*range(1, 40), 5, 5, 17]])
    one = sorted(map(tuple, splitting.split_ratings(rows).collect()))
    assert sorted(map(tuple, splitting.split_ratings(rows, block_bits=2).collect())) == one


def test_cohorts_do_not_depend_on_partitioning(spark):
    rows = [(u, b, 1, 3, 0) for u in range(60) for b in range(12)]
    one = splitting.split_ratings(_ratings(spark, rows).coalesce(1)).collect()
    four = splitting.split_ratings(_ratings(spark, rows).repartition(4, "book_id")).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, four))


def _factors(spark, rows):
    return spark.createDataFrame(rows, "id long, features array<float>")


def test_exact_top_k_orders_ties_by_id_and_includes_everything(spark):
    users = _factors(spark, [(1, [1.0])])
    books = _factors(spark, [(7, [4.0]), (5, [4.0]), (9, [3.0]), (2, [2.99])])
    top = topk.exact_top_k(users, books, 2).orderBy("pos").collect()
    assert [r["iid"] for r in top] == [5, 7]
    full = topk.exact_top_k(users, books, 10).orderBy("pos").collect()
    lists = spark.createDataFrame([(1, r["pos"], r["iid"], r["score"]) for r in full],
                                  "user_id long, pos int, book_id long, score double")
    kept = ranking.cut_by_score(lists, 3.0).orderBy("pos").collect()
    assert [r["book_id"] for r in kept] == [5, 7, 9]


def test_blocked_top_k_equals_single_block(spark):
    import random

    rnd = random.Random(3)
    users = _factors(spark, [(u, [rnd.uniform(-1, 1) for _ in range(4)]) for u in range(40)])
    books = _factors(spark, [(b, [rnd.uniform(-1, 1) for _ in range(4)]) for b in range(300)])
    one = topk.exact_top_k(users, books, 7).collect()
    # keep many shuffle partitions so block keys must meet by hash, not by luck
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        many = topk.exact_top_k(users, books, 7, query_block_rows=6, item_block_rows=37).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(one) == 40 * 7
    assert sorted((r["qid"], r["pos"], r["iid"]) for r in one) == sorted((r["qid"], r["pos"], r["iid"]) for r in many)


def _metrics(spark, lists, truths, k):
    list_rows = [(u, p + 1, b) for u, items in lists.items() for p, b in enumerate(items)]
    lists_df = spark.createDataFrame(list_rows, "user_id long, pos int, book_id long")
    truth_df = spark.createDataFrame([(u, b) for u, bs in truths.items() for b in set(bs)], "user_id long, book_id long")
    listed = spark.createDataFrame([(u,) for u in lists], "user_id long")
    return ranking.ranking_metrics(lists_df, truth_df, listed, k).first()


def test_precision_and_map_keep_or_drop_empty_lists(spark):
    lists = {1: [1, 2, 3], 2: [4], 3: []}
    truths = {1: [1, 3, 9], 2: [4, 5], 3: [7]}
    kept = _metrics(spark, lists, truths, 3)
    assert kept["n_users"] == 3
    assert kept["precision_at_k"] == pytest.approx(0.333333, abs=1e-6)
    assert kept["map"] == pytest.approx(0.351852, abs=1e-6)
    dropped = _metrics(spark, {1: [1, 2, 3], 2: [4]}, truths, 3)
    assert dropped["precision_at_k"] == pytest.approx(0.5)
    assert dropped["map"] == pytest.approx(0.527778, abs=1e-6)


def test_average_precision_divides_by_distinct_truth(spark):
    row = _metrics(spark, {1: [1, 2]}, {1: [1, 1, 2, 3, 4]}, 2)
    assert row["precision_at_k"] == pytest.approx(1.0)
    assert row["map"] == pytest.approx(0.5)


def _votes(spark, rows):
    fields = ", ".join(f"{g}: bigint" for g in ("children", "comics", "fantasy", "fiction", "history", "mystery",
                                               "nonfiction", "poetry", "romance", "young_adult"))
    schema = f"book_id string, genres struct<{fields.replace(': ', ' ')}>"
    return spark.createDataFrame(rows, schema)


def test_dominant_genre_rules(spark):
    def votes(**kw):
        base = dict.fromkeys(("children", "comics", "fantasy", "fiction", "history", "mystery", "nonfiction",
                              "poetry", "romance", "young_adult"))
        base.update(kw)
        return tuple(base.values())

    rows = [("a", votes(fiction=2, poetry=2)), ("b", votes(poetry=-1)), ("c", votes()), ("d", None),
            ("e", votes(romance=1)), ("e", votes(history=3, romance=4))]
    got = dict(metadata.dominant_genres(_votes(spark, rows)).collect())
    assert got == {"a": "fiction", "b": "children", "c": "none", "d": "none", "e": "romance"}
    single = _votes(spark, [("x", votes(fiction=None, poetry=-2))]).select(dominant_genre(F.col("genres"))).first()[0]
    assert single == "children"


def test_unusable_map_rows_are_dropped(spark):
    rows = [("12", "B1"), ("x", "B2"), ("", "B3"), ("1e5", "B4"), ("12", "B1"), (" 7", "B5")]
    df = spark.createDataFrame(rows, "book_id_csv string, book_id string")
    assert [tuple(r) for r in metadata.book_id_lookup(df).collect()] == [(12, "B1")]


def test_dense_ids_follow_id_order(spark):
    df = spark.createDataFrame([(40,), (7,), (19,)], "id long")
    assert dict(metadata.dense_ids(df, "id").select("id", "dense_id").collect()) == {7: 1, 19: 2, 40: 3}
    # dense and sparse, up to the ends of 64 bits, in no order
    for ids in (F.col("id") * 7, F.col("id") * F.lit(2**50) - F.lit(2**62)):
        wide = spark.range(0, 8000).select(ids.alias("id"), F.lit("kept").alias("_range_")).repartition(5)
        got = metadata.dense_ids(wide).orderBy("id").collect()
        assert [r["dense_id"] for r in got] == list(range(1, len(got) + 1)) and got[0]["_range_"] == "kept"
    assert metadata.dense_ids(df.limit(0)).count() == 0


def test_factor_norms_skip_broken_rows_and_report_empty_tables(spark, scratch):
    from shelfrec.plans import reports

    broken = [None, [1.0] * 9, [float("nan")] * 10, [None] * 10, [float("inf")] * 10]
    features = [[float(norm)] + [0.0] * 9 for norm in (4, 1, 3, 2)] + broken
    schema = "id long, features array<float>"
    spark.createDataFrame(list(enumerate(features)), schema).write.parquet(f"{scratch}/user_factors.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/book_factors.parquet")
    rows = {row["side"]: tuple(row)[1:] for row in reports.factor_norm_profile(spark, scratch).collect()}
    assert rows["user"] == (9, 5, 0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 4.0, 2.5)
    assert rows["book"] == (0, 0, 0, *[None] * 8)


def test_the_translated_log_keeps_the_rows_of_a_reader_together(spark, scratch, shuffled_joins):
    _ratings(spark, [(u, b, 1, 3, 0) for u in range(20) for b in range(30)]).write.parquet(f"{scratch}/interactions.parquet")
    for side, n in (("user", 20), ("book", 30)):
        ids = spark.createDataFrame([(str(i), f"{side}-{i}") for i in range(n)], f"{side}_id_csv string, {side}_id string")
        ids.write.parquet(f"{scratch}/{side}_id_map.parquet")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # or so few rows would end in one partition
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = reports.interactions_external_ids(spark, scratch).select("user_ext", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(rows) == 600
    assert len(set(rows)) == 20

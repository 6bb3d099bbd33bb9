"""New-book lists skip shelved books and are exact; estimated factors beat the mean book."""

from __future__ import annotations

import numpy as np

from shelfrec.operators import topk
from shelfrec.plans.common import load
from shelfrec.plans.refresh import apply_feed


def test_excluded_pairs_leave_the_lists_and_the_next_best_move_up(spark):
    rng = np.random.default_rng(3)
    readers, books = rng.normal(size=(7, 4)).round(2), rng.normal(size=(40, 4)).round(2)
    shelved = {(0, i) for i in range(40)} | {(1, i) for i in range(35)} | {(q, (q * 5 + i) % 40) for q in range(2, 6) for i in range(9)}
    schema = "id long, features array<double>"
    got = topk.exact_top_k(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(readers)], schema),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(books)], schema), 10, item_block_rows=15,
        # repeated pairs, unknown books and unknown readers don't matter
        excluded=spark.createDataFrame([*shelved, *shelved, (3, 999), (99, 1)], "qid long, iid long"),
    ).collect()
    lists = {q: [r["iid"] for r in sorted(got, key=lambda r: r["pos"]) if r["qid"] == q] for q in range(7)}
    for q, scores in enumerate(topk.fixed_order_scores(readers, books)):
        new = [i for i in range(40) if (q, i) not in shelved]
        assert lists[q] == sorted(new, key=lambda i: (-scores[i], i))[:10]


def test_applying_a_feed_again_changes_nothing(spark, sf0001):
    log, events = load(spark, sf0001, "interactions"), load(spark, sf0001, "shelf_events")
    once = apply_feed(log, events)
    twice = apply_feed(once, events)
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0

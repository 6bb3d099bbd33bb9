"""Index search: exactness at depth 0, inner product (not cosine), recall."""

from __future__ import annotations

import os
import random

import numpy as np
from shelfrec.operators import  topk


def _factors(spark, rows):
    return spark.createDataFrame(rows, "id long, features array<float>")


def _random_factors(spark, n, dim, seed):
    rnd = random.Random(seed)
    return _factors(spark, [(i, [rnd.gauss(0, 1) for _ in range(dim)]) for i in range(n)])


def _recall(found, exact):
    return found.select("qid", "id").join(exact, ["qid", "id"]).count() / exact.count()


def test_items_too_short_to_enter_a_list_are_not_scored(monkeypatch):
    rng = np.random.default_rng(6)
    items = rng.standard_normal((4000, 6)) * rng.pareto(2, (4000, 1))
    items[::7] = items[1::7][: len(items[::7])]
    items[5] = np.nan
    queries, ids = rng.standard_normal((50, 6)), rng.permutation(4000)
    queries[3] = 0
    left_out = [ids[rng.integers(0, 4000, 40)] if i % 2 else None for i in range(50)]
    monkeypatch.setattr(topk, "ITEMS_AT_ONCE", 100)
    for excluded in (None, left_out):
        scores = topk.fixed_order_scores(queries, items)
        for row, names in zip(scores, excluded or [None] * 50):
            if names is not None:
                row[np.isin(ids, names)] = np.nan
        expected = topk.top_k_rows(scores, ids, 20)
        chosen, found, n_scored = topk.best_items(queries, items, ids, 20, excluded)
        assert all((a == b).all() for a, b in zip(chosen, expected, strict=True))
        assert all((a == row[b]).all() for a, b, row in zip(found, expected, scores, strict=True))
        assert n_scored < 0.5 * scores.size


def test_exact_lists_are_final_after_scoring_and_take_odd_vectors(spark):
    """However many items there are, lists are made in one task each: no partial lists are shuffled."""
    vectors = np.random.default_rng(8).standard_normal((3000, 3)).round(1)
    vectors[7], vectors[8], vectors[9] = [np.inf, 0, 1], [np.nan, 1, 1], 0
    items = _factors(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    queries = _factors(spark, [(1, [1.0, 2.0, 3.0]), (2, [0.0, 0.0, 0.0]), (3, [1e-30, 0.0, 0.0]), (4, [1e20, -1e20, 0.0])])
    best = topk.exact_top_k(queries, items, 40, query_block_rows=1, item_block_rows=100)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Window" not in plan
    found = {q: [(r["iid"], r["score"]) for r in best.where(f"qid = {q}").orderBy("pos").collect()] for q in range(1, 5)}
    asked = np.array([r["features"] for r in queries.orderBy("id").collect()])
    with np.errstate(invalid="ignore"):
        scores = topk.fixed_order_scores(asked, np.array([r["features"] for r in items.orderBy("id").collect()]))
    for q, row in enumerate(scores, 1):
        assert found[q] == [(i, row[i]) for i in topk.top_k_rows(row[None], np.arange(3000), 40)[0]]


def test_scores_that_reach_a_limit_are_all_found():
    rng = np.random.default_rng(5)
    for n in (7, 16, 100):
        scores, least = rng.integers(0, 9, (20, n)).astype(np.float32), rng.integers(3, 9, 20).astype(np.float32)
        scores[rng.random(scores.shape) < 0.05] = np.nan
        least[0] = -np.inf
        found = set(zip(*(part.tolist() for part in topk.reaching(scores, least)), strict=True))
        assert found == set(zip(*(part.tolist() for part in np.nonzero(scores >= least[:, None])), strict=True))


def test_lists_hold_the_smallest_ids_of_equal_scores():
    rng = np.random.default_rng(6)
    queries, items, ids = rng.integers(-1, 2, (9, 3)).astype(float), rng.integers(-2, 3, (400, 3)).astype(float), rng.permutation(400)
    best = topk.BestLists(queries, 30)
    for begin in range(0, 400, 50):
        best.add(items[begin:begin + 50], ids[begin:begin + 50], 4.0)
    rows, found, scores = best.lists()
    for row, expected in enumerate(queries @ items.T):
        order = np.lexsort((ids, -expected))[:30]
        assert found[rows == row].tolist() == ids[order].tolist() and scores[rows == row].tolist() == expected[order].tolist()

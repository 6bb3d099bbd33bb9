"""Sketches and index searches stay within their stated error of the exact result."""

from __future__ import annotations

import math

from shelfrec.plans import evaluation, reports
from tests.compare import duckdb_result


def test_distinct_readers_are_close(spark, sf001):
    exact = duckdb_result(sf001, """SELECT book_id, COUNT(DISTINCT user_id) AS n FROM interactions
                                    WHERE book_id IS NOT NULL GROUP BY book_id""").set_index("book_id")["n"]
    found = reports.approx_distinct_readers_per_book(spark, sf001).toPandas().set_index("book_id")["n_readers_approx"]
    assert set(found.index) == set(exact.index)
    assert ((found - exact).abs() <= (0.05 * exact).clip(lower=2)).all()


def test_quantiles_lie_between_their_neighbours(spark, sf001):
    ratings = duckdb_result(sf001, """SELECT book_id, list(rating ORDER BY rating) AS r FROM interactions
                                      WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY book_id""")
    found = {row["book_id"]: row for row in reports.approx_rating_quantiles(spark, sf001).collect()}
    assert len(found) == len(ratings)
    for book, own in zip(ratings["book_id"], ratings["r"], strict=True):
        assert found[book]["n_ratings"] == len(own)
        for name, share in (("median", 0.5), ("p90", 0.9)):
            low, high = (own[math.ceil((share + margin) * len(own)) - 1] for margin in (-0.01, 0.01))
            assert low <= found[book][name] <= high


def test_top_books_are_close(spark, sf001):
    exact = duckdb_result(sf001, """SELECT book_id, COUNT(*) AS n FROM interactions
                                    WHERE book_id IS NOT NULL AND rating > 0 GROUP BY book_id""").set_index("book_id")["n"]
    found = reports.approx_top_books(spark, sf001).toPandas().set_index("book_id")["n_ratings_approx"]
    last, total = exact.nlargest(100).iloc[-1], exact.sum()
    assert len(found) == 100
    assert ((found - exact[found.index]).abs() <= 0.001 * total).all()
    assert (exact[found.index] >= last - 0.002 * total).all()
    assert set(exact[exact > last + 0.002 * total].index) <= set(found.index)


def test_exact_lists_are_made_once(spark, sf0001):
    for job in (evaluation.extract_items, evaluation.recommendation_coverage):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("MapInArrow score(") == 1


def test_passing_books_are_listed_where_they_are_found(spark, sf0001):
    plan = evaluation.extract_items(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("MapInArrow score(")[0]

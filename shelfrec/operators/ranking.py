"""Ranking lists, relevance truth and ranking metrics, all as DataFrames.

Lists are long-form rows ``(user_id, pos, book_id[, score])``. Metrics follow
the usual recommender definitions:

* precision@k = hits among the first k entries / k, dividing by k even when a
  list is shorter;
* AP = sum over list positions p holding a relevant item of
  (relevant items in positions 1..p) / p, divided by the number of distinct
  relevant items (not by min(k, that number));
* both are averaged over evaluated users, who have a list (possibly empty)
  and a non-empty truth.

Per-user work is bounded by k (hits) and by the user's distinct relevant
items, so no step gathers an unbounded group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELEVANT_RATING = 3.0
SCORE_CUT = 3.0


def relevant_only(rows: DataFrame, min_rating: float = RELEVANT_RATING) -> DataFrame:
    """Rows rated at least ``min_rating``: user_id, book_id, rating."""
    return rows.where(F.col("rating") >= min_rating).select("user_id", "book_id", "rating")


def truth_pairs(rows: DataFrame, min_rating: float = RELEVANT_RATING) -> DataFrame:
    """Distinct (user_id, book_id) rated at least ``min_rating``."""
    return relevant_only(rows, min_rating).select("user_id", "book_id").distinct()


def truth_list(rows: DataFrame, min_rating: float = RELEVANT_RATING, distinct: bool = False) -> DataFrame:
    """user_id, book_ids: each user's relevant books sorted ascending.

    Repeats are kept unless ``distinct``. Rows are collapsed to (book, count)
    before grouping, so a heavy user's repeats never travel one by one.
    """
    counted = (
        relevant_only(rows, min_rating)
        .groupBy("user_id", "book_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if distinct:
        counted = counted.withColumn("n", F.lit(1))
    grouped = counted.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("book_id", "n"))).alias("bn")
    )
    return grouped.select(
        "user_id",
        F.flatten(F.transform("bn", lambda e: F.array_repeat(e["book_id"], e["n"].cast("int")))).alias("book_ids"),
    )


def cut_by_score(lists: DataFrame, min_score: float = SCORE_CUT, sorted_by_score: bool = True) -> DataFrame:
    """Keep list entries scoring at least ``min_score``.

    Lists ranked by score descending keep a prefix, so positions stay as they
    are and no shuffle is needed; otherwise the kept entries are renumbered.
    """
    kept = lists.where(F.col("score") >= min_score)
    if sorted_by_score:
        return kept
    w = Window.partitionBy("user_id").orderBy("pos")
    return kept.withColumn("pos", F.row_number().over(w))


def list_arrays(lists: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """user_id, book_ids (array in position order); users given in ``users``
    but without entries get an empty array. Lists are bounded by k."""
    arrays = lists.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "book_id"))).alias("pb")
    ).select("user_id", F.transform("pb", lambda e: e["book_id"]).alias("book_ids"))
    if users is None:
        return arrays
    return users.join(arrays, "user_id", "left").select(
        "user_id", F.coalesce("book_ids", F.array().cast("array<bigint>")).alias("book_ids")
    )


def per_user_scores(lists: DataFrame, truth: DataFrame, listed_users: DataFrame, k: int) -> DataFrame:
    """user_id, precision, ap for users that have a list and a non-empty truth.

    ``lists``: user_id, pos, book_id (entries beyond k are ignored);
    ``truth``: distinct (user_id, book_id); ``listed_users``: users that own a
    list, including empty ones.
    """
    truth_size = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_truth"))
    evaluated = listed_users.select("user_id").distinct().join(truth_size, "user_id")
    hits = lists.where(F.col("pos") <= k).select("user_id", "pos", "book_id").join(truth, ["user_id", "book_id"])
    w = Window.partitionBy("user_id").orderBy("pos")
    hits = hits.withColumn("hits_so_far", F.row_number().over(w))
    per_user = hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.sum(F.col("hits_so_far") / F.col("pos")).alias("prec_sum"),
    )
    joined = evaluated.join(per_user, "user_id", "left")
    return joined.select(
        "user_id",
        (F.coalesce(F.col("n_hits"), F.lit(0)) / F.lit(float(k))).alias("precision"),
        (F.coalesce(F.col("prec_sum"), F.lit(0.0)) / F.col("n_truth")).alias("ap"),
    )


def ranking_metrics(lists: DataFrame, truth: DataFrame, listed_users: DataFrame, k: int) -> DataFrame:
    """One row: n_users, precision_at_k, map."""
    scores = per_user_scores(lists, truth, listed_users, k)
    return scores.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("precision").alias("precision_at_k"),
        F.avg("ap").alias("map"),
    )


def bootstrap_intervals(scores: DataFrame, columns: list[str], by: list[str] | None = None, replicates: int = 200,
                        level: float = 0.95, seed: int = 42) -> DataFrame:
    """For each column, its mean over readers with the bounds of a bootstrap interval:
    the columns of ``by``, then <column>, <column>_low and <column>_high.

    ``scores`` has one row for each reader (user_id) and group. A replicate draws readers with
    replacement; at any size this comes to giving each a Poisson weight, here made from a
    hash of the reader. So one pass sums all replicates, and the result can be repeated.
    """
    by = by or []
    drawn = F.pmod(F.xxhash64(F.lit(seed), "user_id", "replicate"), F.lit(2**52)) / F.lit(float(2**52))
    # the weight is the number of steps of the Poisson(1) distribution function below a uniform number
    steps = [sum(1 / math.factorial(i) for i in range(j + 1)) / math.e for j in range(12)]
    weighted = scores.select(*by, "user_id", *columns, F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("replicate"))
    # replicate 0 is the mean itself
    weight = F.when(F.col("replicate") == 0, F.lit(1)).otherwise(sum((drawn >= step).cast("int") for step in steps))
    weighted = weighted.withColumn("weight", weight)
    means = weighted.groupBy(*by, "replicate").agg(
        *(F.try_divide(F.sum(F.col("weight") * F.col(c)), F.sum("weight")).alias(c) for c in columns)
    )
    tail, redrawn = (1 - level) / 2, F.col("replicate") > 0
    return means.groupBy(*by).agg(*(measure for c in columns for measure in (
        F.max(F.when(~redrawn, F.col(c))).alias(c),
        F.percentile(F.when(redrawn, F.col(c)), tail).alias(f"{c}_low"),
        F.percentile(F.when(redrawn, F.col(c)), 1 - tail).alias(f"{c}_high"),
    )))

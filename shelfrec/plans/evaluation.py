"""Scoring and evaluation of factor models on the held-out splits.

A factor model is a pair of tables ``(id, features)`` for users and books.
Exact lists come from the blocked top-k operator; metrics are computed in
long form with bounded per-user work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.functions.vectors import factor_rank
from shelfrec.operators import ranking, scoring, topk
from shelfrec.operators.splitting import rated_rows
from shelfrec.plans.common import load, saved_split, split_rows
from shelfrec.plans.prepare import _COHORTS

K = 500


def factor_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "user_factors"), load(spark, data_dir, "book_factors")


def query_users(rows: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Distinct users of ``rows`` that have factors: id, features."""
    users = rows.select(F.col("user_id").alias("id")).distinct()
    return user_factors.join(users, "id", "left_semi")


def exact_lists(queries: DataFrame, book_factors: DataFrame, k: int) -> DataFrame:
    """user_id, pos, book_id, score: exact top-k books per query user."""
    top = topk.exact_top_k(queries, book_factors, k)
    return top.select(F.col("qid").alias("user_id"), "pos", F.col("iid").alias("book_id"), "score")


def evaluate_factors(rows: DataFrame, user_factors: DataFrame, book_factors: DataFrame,
                     k: int = K, cut: float = ranking.SCORE_CUT,
                     min_rating: float = ranking.RELEVANT_RATING) -> DataFrame:
    """n_users, rmse, precision_at_k, map of a factor model on held-out rows.

    RMSE covers rows whose user and book both have factors. Lists are the
    exact top-k, then entries scoring at least ``cut`` (order kept, possibly
    empty). Users need factors and a non-empty truth.
    """
    rank = factor_rank(book_factors)
    err = scoring.rmse(scoring.predict_pairs(rows, user_factors, book_factors, rank)).select("rmse")
    queries = query_users(rows, user_factors)
    lists = ranking.cut_by_score(exact_lists(queries, book_factors, k), cut)
    truth = ranking.truth_pairs(rows, min_rating)
    listed = queries.select(F.col("id").alias("user_id"))
    metrics = ranking.ranking_metrics(lists, truth, listed, k)
    return metrics.select("n_users", err.scalar().alias("rmse"), "precision_at_k", "map")


def evaluate_exact(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    uf, bf = factor_tables(spark, data_dir)
    return evaluate_factors(split_rows(spark, data_dir, "val", seed), uf, bf, k)


def evaluate_test(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    uf, bf = factor_tables(spark, data_dir)
    return evaluate_factors(split_rows(spark, data_dir, "test", seed), uf, bf, k)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated interaction with both factors: user_id, book_id, rating, prediction."""
    uf, bf = factor_tables(spark, data_dir)
    rated = rated_rows(load(spark, data_dir, "interactions"))
    pred = scoring.predict_pairs(rated, uf, bf, factor_rank(bf), spread=True)
    return pred.select("user_id", "book_id", "rating", "prediction")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rmse(predict_ratings(spark, data_dir))


def cold_start_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Validation rows that cannot be scored: n_rows, n_no_user, n_no_book, n_scored."""
    uf, bf = factor_tables(spark, data_dir)
    val = split_rows(spark, data_dir, "val", seed)
    users = uf.select(F.col("id").alias("user_id"), F.lit(True).alias("has_user"))
    books = bf.select(F.col("id").alias("book_id"), F.lit(True).alias("has_book"))
    flagged = val.join(users, "user_id", "left").join(books, "book_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("has_user").isNull(), 1)).alias("n_no_user"),
        F.count(F.when(F.col("has_book").isNull(), 1)).alias("n_no_book"),
        F.count(F.when(F.col("has_user") & F.col("has_book"), 1)).alias("n_scored"),
    )


def global_mean_rmse(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The error of predicting the mean train rating: n_train, mean_rating, n_val, rmse."""
    split = saved_split(spark, data_dir, seed)
    train = split.where(F.col("split") == "train").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )
    mean = train.select("mean_rating").scalar()
    val = split.where(F.col("split") == "val").agg(
        F.count(F.lit(1)).alias("n_val"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("rmse"),
    )
    return val.select(
        train.select("n_train").scalar().alias("n_train"), mean.alias("mean_rating"), "n_val", "rmse"
    )


def recommend_top_k(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    """Exact top-k books for each validation reader with factors:
    user_id, pos, book_id, score."""
    uf, bf = factor_tables(spark, data_dir)
    queries = query_users(split_rows(spark, data_dir, "val", seed), uf)
    return exact_lists(queries, bf, k)


def extract_items(spark: SparkSession, data_dir: str, k: int = K, cut: float = ranking.SCORE_CUT,
                  seed: int = 42) -> DataFrame:
    """user_id, book_ids: each listed reader's books scoring at least ``cut``,
    in rank order; an empty array when none pass."""
    uf, bf = factor_tables(spark, data_dir)
    lists = topk.exact_top_k(query_users(split_rows(spark, data_dir, "val", seed), uf), bf, k, packed=True)
    # scores fall, so the passing books come first
    n_passing = F.size(F.filter("scores", lambda score: score >= cut))
    return lists.select(F.col("qid").alias("user_id"), F.slice("iids", 1, n_passing).alias("book_ids"))


def relevant_only(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return ranking.relevant_only(split_rows(spark, data_dir, "val", seed))


def truth_list(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return ranking.truth_list(split_rows(spark, data_dir, "val", seed))


def truth_set(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return ranking.truth_list(split_rows(spark, data_dir, "val", seed), distinct=True)


def _validation_lists(spark, data_dir, k, seed):
    uf, bf = factor_tables(spark, data_dir)
    val = split_rows(spark, data_dir, "val", seed)
    queries = query_users(val, uf)
    lists = ranking.cut_by_score(exact_lists(queries, bf, k), ranking.SCORE_CUT)
    listed = queries.select(F.col("id").alias("user_id"))
    return val, lists, listed


def precision_at_k(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    val, lists, listed = _validation_lists(spark, data_dir, k, seed)
    metrics = ranking.ranking_metrics(lists, ranking.truth_pairs(val), listed, k)
    return metrics.select("n_users", "precision_at_k")


def mean_average_precision(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    val, lists, listed = _validation_lists(spark, data_dir, k, seed)
    metrics = ranking.ranking_metrics(lists, ranking.truth_pairs(val), listed, k)
    return metrics.select("n_users", "map")


def popular_books(train: DataFrame, k: int) -> DataFrame:
    """book_id, pos: the ``k`` books with the most relevant train rows, ties by smaller id."""
    popular = (
        train.where(F.col("rating") >= ranking.RELEVANT_RATING)
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("book_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("n").desc(), F.col("book_id").asc())
    return popular.select("book_id", F.row_number().over(order).alias("pos"))


def popularity_recommend_eval(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    """Most-popular-books baseline on validation: n_users, precision_at_k, map.

    The list, the same for every user, holds the k books with the most
    relevant train rows. It is bounded by k, so it is broadcast to the truth
    rows instead of being copied per user.
    """
    split = saved_split(spark, data_dir, seed)
    truth = ranking.truth_pairs(split.where(F.col("split") == "val"))
    truth_size = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_truth"))
    hits = truth.join(F.broadcast(popular_books(split.where(F.col("split") == "train"), k)), "book_id")
    w = Window.partitionBy("user_id").orderBy("pos")
    hits = hits.withColumn("hits_so_far", F.row_number().over(w))
    per_user = hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_hits"), F.sum(F.col("hits_so_far") / F.col("pos")).alias("prec_sum")
    )
    scored = truth_size.join(per_user, "user_id", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(F.coalesce(F.col("n_hits"), F.lit(0)) / F.lit(float(k))).alias("precision_at_k"),
        F.avg(F.coalesce(F.col("prec_sum"), F.lit(0.0)) / F.col("n_truth")).alias("map"),
    )


def recommendation_coverage(spark: SparkSession, data_dir: str, k: int = K, seed: int = 42) -> DataFrame:
    """Catalogue reach of exact top-k lists: n_users, n_books_recommended,
    coverage, top_book_share.

    A list has a first place and names a book once, so counting needs no distinct readers.
    """
    lists = recommend_top_k(spark, data_dir, k, seed)
    n_books = load(spark, data_dir, "book_factors").select(F.count(F.lit(1))).scalar()
    per_book = lists.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_users_book"), F.count_if(F.col("pos") == 1).alias("n_first")
    )
    n_users = F.col("n_users")
    return per_book.agg(
        F.coalesce(F.sum("n_first"), F.lit(0)).alias("n_users"),
        F.count(F.lit(1)).alias("n_books_recommended"),
        F.max("n_users_book").alias("top_users"),
    ).select(
        "n_users",
        "n_books_recommended",
        F.try_divide(F.col("n_books_recommended").cast("double"), n_books).alias("coverage"),
        F.try_divide(F.col("top_users").cast("double"), n_users).alias("top_book_share"),
    )


# Reference SQL (DuckDB, input tables as views) stating what the jobs return.


_RANK = 10
_DOT = " + ".join(f"CAST(u.features[{i}] AS DOUBLE) * CAST(b.features[{i}] AS DOUBLE)" for i in range(1, _RANK + 1))

_SPLIT_CTE = f"""{_COHORTS},
split AS (
  SELECT user_id, book_id, rating,
    CASE WHEN cohort = 'val' AND rn % 2 = 1 THEN 'val'
         WHEN cohort = 'test' AND rn % 2 = 0 THEN 'test' ELSE 'train' END AS split
  FROM numbered
)"""


def _held_out_ctes(split: str, k: int = K) -> str:
    return f"""{_SPLIT_CTE},
held AS (SELECT * FROM split WHERE split = '{split}'),
qusers AS (SELECT DISTINCT h.user_id FROM held h JOIN user_factors f ON f.id = h.user_id),
scored AS (
  SELECT q.user_id, b.id AS book_id, {_DOT} AS score
  FROM qusers q JOIN user_factors u ON u.id = q.user_id CROSS JOIN book_factors b
),
top AS (
  SELECT * FROM (
    SELECT user_id, book_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id ASC) AS pos
    FROM scored) WHERE pos <= {k}
),
lists AS (SELECT * FROM top WHERE score >= 3.0),
truth AS (SELECT DISTINCT user_id, book_id FROM held WHERE rating >= 3),
tsize AS (SELECT user_id, COUNT(*) AS n_truth FROM truth GROUP BY user_id),
hits AS (
  SELECT l.user_id, l.pos,
         row_number() OVER (PARTITION BY l.user_id ORDER BY l.pos) AS hits_so_far
  FROM lists l JOIN truth t ON t.user_id = l.user_id AND t.book_id = l.book_id
),
per_user AS (
  SELECT s.user_id, COALESCE(COUNT(h.pos), 0) / {float(k)} AS prec,
         COALESCE(SUM(h.hits_so_far / h.pos), 0) / MAX(s.n_truth) AS ap
  FROM tsize s JOIN qusers q ON q.user_id = s.user_id
  LEFT JOIN hits h ON h.user_id = s.user_id
  GROUP BY s.user_id
),
errs AS (
  SELECT h.rating - ({_DOT}) AS e
  FROM held h JOIN user_factors u ON u.id = h.user_id JOIN book_factors b ON b.id = h.book_id
)"""


def _metrics_sql(split: str) -> str:
    return f"""
WITH {_held_out_ctes(split)}
SELECT COUNT(*) AS n_users, (SELECT sqrt(avg(e * e)) FROM errs) AS rmse,
       avg(prec) AS precision_at_k, avg(ap) AS map
FROM per_user
"""


VALIDATION_METRICS_SQL = _metrics_sql("val")
TEST_METRICS_SQL = _metrics_sql("test")

VALIDATION_TOP_K_SQL = f"""
WITH {_held_out_ctes('val')}
SELECT user_id, CAST(pos AS INTEGER) AS pos, book_id, score FROM top
"""

VALIDATION_PRECISION_SQL = f"WITH {_held_out_ctes('val')} SELECT COUNT(*) AS n_users, avg(prec) AS precision_at_k FROM per_user"
VALIDATION_MAP_SQL = f"WITH {_held_out_ctes('val')} SELECT COUNT(*) AS n_users, avg(ap) AS map FROM per_user"

VALIDATION_PASSING_ITEMS_SQL = f"""
WITH {_held_out_ctes('val')}
SELECT q.user_id,
       COALESCE(list(l.book_id ORDER BY l.pos) FILTER (WHERE l.book_id IS NOT NULL), []) AS book_ids
FROM (SELECT DISTINCT user_id FROM top) q LEFT JOIN lists l ON l.user_id = q.user_id
GROUP BY q.user_id
"""

VALIDATION_RELEVANT_SQL = f"""
WITH {_SPLIT_CTE}
SELECT user_id, book_id, rating FROM split WHERE split = 'val' AND rating >= 3
"""

VALIDATION_TRUTH_LIST_SQL = f"""
WITH {_SPLIT_CTE}
SELECT user_id, list(book_id ORDER BY book_id) AS book_ids
FROM split WHERE split = 'val' AND rating >= 3 GROUP BY user_id
"""

VALIDATION_TRUTH_SET_SQL = f"""
WITH {_SPLIT_CTE}
SELECT user_id, list(DISTINCT book_id ORDER BY book_id) AS book_ids
FROM split WHERE split = 'val' AND rating >= 3 GROUP BY user_id
"""

RATING_PREDICTIONS_SQL = f"""
SELECT i.user_id, i.book_id, i.rating, {_DOT} AS prediction
FROM interactions i JOIN user_factors u ON u.id = i.user_id JOIN book_factors b ON b.id = i.book_id
WHERE i.rating > 0
"""

PREDICTION_RMSE_SQL = f"""
SELECT COUNT(*) AS n_rows, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM ({RATING_PREDICTIONS_SQL})
"""

VALIDATION_COLD_START_SQL = f"""
WITH {_SPLIT_CTE}
SELECT COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE u.id IS NULL) AS n_no_user,
       COUNT(*) FILTER (WHERE b.id IS NULL) AS n_no_book,
       COUNT(*) FILTER (WHERE u.id IS NOT NULL AND b.id IS NOT NULL) AS n_scored
FROM split s LEFT JOIN user_factors u ON u.id = s.user_id LEFT JOIN book_factors b ON b.id = s.book_id
WHERE s.split = 'val'
"""

GLOBAL_MEAN_BASELINE_SQL = f"""
WITH {_SPLIT_CTE},
m AS (SELECT COUNT(*) AS n_train, avg(CAST(rating AS DOUBLE)) AS mean_rating FROM split WHERE split = 'train')
SELECT m.n_train, m.mean_rating, COUNT(*) AS n_val,
       sqrt(avg((s.rating - m.mean_rating) * (s.rating - m.mean_rating))) AS rmse
FROM split s CROSS JOIN m WHERE s.split = 'val' GROUP BY m.n_train, m.mean_rating
"""

POPULARITY_BASELINE_SQL = f"""
WITH {_SPLIT_CTE},
popular AS (
  SELECT book_id, row_number() OVER (ORDER BY n DESC, book_id ASC) AS pos FROM (
    SELECT book_id, COUNT(*) AS n FROM split WHERE split = 'train' AND rating >= 3 GROUP BY book_id)
  QUALIFY pos <= {K}
),
truth AS (SELECT DISTINCT user_id, book_id FROM split WHERE split = 'val' AND rating >= 3),
tsize AS (SELECT user_id, COUNT(*) AS n_truth FROM truth GROUP BY user_id),
hits AS (
  SELECT t.user_id, p.pos, row_number() OVER (PARTITION BY t.user_id ORDER BY p.pos) AS c
  FROM truth t JOIN popular p USING (book_id)
),
per_user AS (
  SELECT s.user_id, COUNT(h.pos) / {float(K)} AS prec, COALESCE(SUM(h.c / h.pos), 0) / MAX(s.n_truth) AS ap
  FROM tsize s LEFT JOIN hits h USING (user_id) GROUP BY s.user_id
)
SELECT COUNT(*) AS n_users, avg(prec) AS precision_at_k, avg(ap) AS map FROM per_user
"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH {_held_out_ctes('val')},
per_book AS (SELECT book_id, COUNT(DISTINCT user_id) AS n FROM top GROUP BY book_id)
SELECT (SELECT COUNT(DISTINCT user_id) FROM top) AS n_users,
       COUNT(*) AS n_books_recommended,
       COUNT(*) / (SELECT COUNT(*) FROM book_factors) AS coverage,
       MAX(n) / (SELECT COUNT(DISTINCT user_id) FROM top) AS top_book_share
FROM per_book
"""

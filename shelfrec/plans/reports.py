"""Profiles and summaries of the interaction log.

Skew: one account may hold a large share of rows. Every report aggregates
per key before any join (map-side combine shrinks a heavy key to one row per
task), so joins against id maps or genres see one row per distinct key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.operators import metadata
from shelfrec.operators.splitting import rated_rows
from shelfrec.plans.common import load

FIELDS = ("user_id", "book_id", "is_read", "rating", "is_reviewed")
TOP_N = 100
HOT_N = 10
NORM_PERCENTS = (1, 25, 50, 75, 99)


def interaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """column, n_rows, n_null, n_invalid for each interaction column, plus a
    'row' line whose n_invalid counts repeated rows."""
    inter = load(spark, data_dir, "interactions")
    base = inter.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in FIELDS],
        F.count(F.when(~F.col("is_read").isin(0, 1), 1)).alias("bad_is_read"),
        F.count(F.when(~F.col("is_reviewed").isin(0, 1), 1)).alias("bad_is_reviewed"),
        F.count(F.when((F.col("rating") < 0) | (F.col("rating") > 5), 1)).alias("bad_rating"),
    )
    users = load(spark, data_dir, "user_id_map").select(F.col("user_id_csv").alias("key")).distinct()
    books = load(spark, data_dir, "book_id_map").select(F.col("book_id_csv").alias("key")).distinct()

    def unknown(col: str, known: DataFrame) -> F.Column:
        per_key = inter.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        keyed = per_key.withColumn("key", F.col(col).cast("string"))
        missing = keyed.join(known, "key", "left_anti")
        return missing.select(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()

    distinct_rows = inter.groupBy(*FIELDS).agg(F.lit(1).alias("one")).select(F.count(F.lit(1))).scalar()
    invalid = {
        "user_id": unknown("user_id", users),
        "book_id": unknown("book_id", books),
        "is_read": F.col("bad_is_read"),
        "rating": F.col("bad_rating"),
        "is_reviewed": F.col("bad_is_reviewed"),
    }
    lines = [
        F.struct(
            F.lit(c).alias("column"), F.col("n_rows"), F.col(f"null_{c}").alias("n_null"),
            invalid[c].cast("long").alias("n_invalid"),
        )
        for c in FIELDS
    ]
    lines.append(
        F.struct(
            F.lit("row").alias("column"), F.col("n_rows"), F.lit(0).cast("long").alias("n_null"),
            (F.col("n_rows") - distinct_rows).cast("long").alias("n_invalid"),
        )
    )
    return base.select(F.explode(F.array(*lines)).alias("r")).select("r.*")


def interactions_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with external reader and book ids (rows without a map entry dropped)."""
    inter = load(spark, data_dir, "interactions")
    users = load(spark, data_dir, "user_id_map").select(
        F.col("user_id_csv").alias("ukey"), F.col("user_id").alias("user_ext")
    ).distinct()
    books = load(spark, data_dir, "book_id_map").select(
        F.col("book_id_csv").alias("bkey"), F.col("book_id").alias("book_ext")
    ).distinct()
    keyed = inter.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("ukey"), F.col("book_id").cast("string").alias("bkey"),
        "is_read", "rating", "is_reviewed",
    )
    # readers last: their ids are long, so they are not shuffled, and equal ones lie together
    return keyed.join(books, "bkey").join(users, "ukey").select(
        "user_ext", "book_ext", "is_read", "rating", "is_reviewed"
    )


def hot_key_report(spark: SparkSession, data_dir: str, n: int = HOT_N) -> DataFrame:
    """column, rank, value, n_rows, share: the ``n`` heaviest user and book ids."""
    inter = load(spark, data_dir, "interactions")
    total = inter.select(F.count(F.lit(1))).scalar()
    parts = []
    for col in ("user_id", "book_id"):
        counts = inter.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
        top = counts.orderBy(F.col("n_rows").desc(), F.col(col).asc()).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col(col).asc())))
        parts.append(
            ranked.select(
                F.lit(col).alias("column"), F.col("rank").cast("int"), F.col(col).alias("value"), "n_rows",
                (F.col("n_rows") / total).alias("share"),
            )
        )
    return parts[0].unionByName(parts[1])


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    inter = load(spark, data_dir, "interactions")
    total = inter.select(F.count(F.lit(1))).scalar()
    return inter.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "share", F.col("n_rows") / total
    )


def user_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """bucket = floor(log2(rated rows)), computed exactly from the bit length."""
    per_user = rated_rows(load(spark, data_dir, "interactions")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    bucket = (F.length(F.bin(F.col("n"))) - 1).cast("int")
    return per_user.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_rows"),
        F.min("n").alias("min_rows"), F.max("n").alias("max_rows"),
    )


def book_popularity(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """rank, book_id, n_ratings, n_readers, avg_rating of the ``n`` most-rated books."""
    inter = load(spark, data_dir, "interactions").where(F.col("book_id").isNotNull())
    starred = F.col("rating").between(1, 5)
    per_pair = inter.groupBy("book_id", "user_id").agg(
        F.count(F.when(starred, 1)).alias("r"), F.sum(F.when(starred, F.col("rating"))).alias("s")
    )
    per_book = per_pair.groupBy("book_id").agg(
        F.sum("r").alias("n_ratings"),
        F.count("user_id").alias("n_readers"),
        F.try_divide(F.sum("s").cast("double"), F.sum("r")).alias("avg_rating"),
    )
    top = per_book.orderBy(F.col("n_ratings").desc(), F.col("book_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_ratings").desc(), F.col("book_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "book_id", "n_ratings", "n_readers", "avg_rating")


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """genre, n_ratings, n_readers, avg_rating over starred rows; books
    without a genre row are 'unknown'."""
    inter = load(spark, data_dir, "interactions").where(
        F.col("book_id").isNotNull() & F.col("rating").between(1, 5)
    )
    per_pair = inter.groupBy("book_id", "user_id").agg(
        F.count(F.lit(1)).alias("r"), F.sum("rating").alias("s")
    )
    genres = metadata.dominant_genres(load(spark, data_dir, "book_genres")).withColumnRenamed("book_id", "external_id")
    lookup = metadata.book_id_lookup(load(spark, data_dir, "book_id_map"))
    book_genre = lookup.join(genres, "external_id").select("book_id", "genre")
    labelled = per_pair.join(book_genre, "book_id", "left").withColumn(
        "genre", F.coalesce(F.col("genre"), F.lit("unknown"))
    )
    return labelled.groupBy("genre").agg(
        F.sum("r").alias("n_ratings"),
        F.countDistinct("user_id").alias("n_readers"),
        (F.sum("s") / F.sum("r")).alias("avg_rating"),
    )


def reader_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, genre, n_rated, share: each reader's starred rows (1-5) per
    dominant book genre ('unknown' for books without a genre row) and their
    share of the reader's starred rows.

    Rows are collapsed per (reader, book) before the genre join, and the
    per-reader total is a window over at most one row per genre.
    """
    inter = load(spark, data_dir, "interactions").where(
        F.col("user_id").isNotNull() & F.col("book_id").isNotNull() & F.col("rating").between(1, 5)
    )
    per_pair = inter.groupBy("user_id", "book_id").agg(F.count(F.lit(1)).alias("r"))
    genres = metadata.dominant_genres(load(spark, data_dir, "book_genres")).withColumnRenamed("book_id", "external_id")
    lookup = metadata.book_id_lookup(load(spark, data_dir, "book_id_map"))
    book_genre = lookup.join(genres, "external_id").select("book_id", "genre")
    labelled = per_pair.join(book_genre, "book_id", "left").withColumn(
        "genre", F.coalesce(F.col("genre"), F.lit("unknown"))
    )
    per_genre = labelled.groupBy("user_id", "genre").agg(F.sum("r").alias("n_rated"))
    total = F.sum("n_rated").over(Window.partitionBy("user_id"))
    return per_genre.select("user_id", "genre", "n_rated", (F.col("n_rated") / total).alias("share"))


def approx_distinct_readers_per_book(spark: SparkSession, data_dir: str, lg_size: int = 14) -> DataFrame:
    """book_id, n_readers_approx from a HyperLogLog sketch per book.

    A sketch is as small as its few readers at first and grows to 2^lg_size bytes, so the
    many books with few readers cost little.
    """
    inter = load(spark, data_dir, "interactions").where(F.col("book_id").isNotNull())
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size))
    return inter.groupBy("book_id").agg(F.coalesce(sketch, F.lit(0)).cast("long").alias("n_readers_approx"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """book_id, n_ratings, median, p90 from a mergeable quantile sketch per book."""
    inter = load(spark, data_dir, "interactions").where(
        F.col("book_id").isNotNull() & F.col("rating").between(1, 5)
    )
    return inter.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"),
    ).select("book_id", "n_ratings", F.col("q")[0].cast("int").alias("median"), F.col("q")[1].cast("int").alias("p90"))


def approx_top_books(spark: SparkSession, data_dir: str, n: int = TOP_N, tracked: int = 10_000) -> DataFrame:
    """rank, book_id, n_ratings_approx from one frequent-items sketch of the
    rated rows; no exact count per book is kept."""
    rated = load(spark, data_dir, "interactions").where(F.col("book_id").isNotNull() & (F.col("rating") > 0))
    sketch = rated.agg(F.expr(f"approx_top_k(book_id, {int(n)}, {int(tracked)})").alias("top"))
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("long").alias("book_id"), F.col("t.count").cast("long").alias("n_ratings_approx")
    )
    ranked = items.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_ratings_approx").desc(), F.col("book_id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "book_id", "n_ratings_approx")


def exact_percentiles(values: DataFrame, key: str, value: str, percents: tuple[int, ...]) -> DataFrame:
    """key, percent, value: the smallest value that at least that percentage of the key's rows don't exceed.

    A quantile sketch brackets each percentile between two values, and only the rows
    between them are sorted; those below count as one.
    """
    margin, accuracy = 0.002, 10_000
    shares = [min(max(p / 100 + side, 0.0), 1.0) for p in percents for side in (-margin, margin)]
    sketch = F.percentile_approx(value, F.array(*map(F.lit, shares)), accuracy)
    sketches = values.groupBy(key).agg(F.count(F.lit(1)).alias("n"), sketch.alias("q"))
    brackets = sketches.select(key, F.inline(F.array(*[
        F.struct(F.lit(p).alias("percent"), F.expr(f"(n * {int(p)} + 99) div 100").alias("needed"),
                 F.col("q")[2 * i].alias("low"), F.col("q")[2 * i + 1].alias("high"))
        for i, p in enumerate(percents)
    ])))
    near = values.join(brackets, key).where(F.col(value) <= F.col("high"))
    counts = near.groupBy(key, "percent", "needed", F.greatest(value, "low").alias(value)).count()
    so_far = F.sum("count").over(Window.partitionBy(key, "percent").orderBy(value))
    reached = counts.withColumn("so_far", so_far).where("so_far >= needed")
    return reached.groupBy(key, "percent").agg(F.min(value).alias(value))


def factor_norm_profile(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """One row for reader factors and one for book factors: side, row counts and the spread of their norms.

    Rows without exactly ``rank`` finite elements are invalid and have no norm.
    """
    sides = {"user": "user_factors", "book": "book_factors"}
    doubles = F.transform("features", lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    norm = F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * x))
    users, books = (
        load(spark, data_dir, table).select(
            F.lit(side).alias("side"), F.when((F.size("features") == rank) & finite, norm).alias("norm"))
        for side, table in sides.items()
    )
    norms = users.unionByName(books)
    totals = norms.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("norm").isNull(), 1)).alias("n_invalid"),
        F.count(F.when(F.col("norm") == 0, 1)).alias("n_zero"), F.min("norm").alias("min_norm"),
        F.max("norm").alias("max_norm"), F.avg("norm").alias("mean_norm"),
    )
    percentiles = exact_percentiles(norms.where("norm IS NOT NULL"), "side", "norm", NORM_PERCENTS)
    wide = percentiles.groupBy("side").agg(*[
        F.max(F.when(F.col("percent") == p, F.col("norm"))).alias(f"p{p:02d}") for p in NORM_PERCENTS
    ])
    both = spark.createDataFrame([(side,) for side in sides], "side string")
    return both.join(totals, "side", "left").join(wide, "side", "left").select(
        "side", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_invalid", "n_zero")],
        "min_norm", *[f"p{p:02d}" for p in NORM_PERCENTS], "max_norm", "mean_norm",
    )


# Reference SQL (DuckDB, input tables as views) stating what the jobs return.

RATING_HISTOGRAM_SQL = """
SELECT rating, COUNT(*) AS n_rows, COUNT(*) / (SELECT COUNT(*) FROM interactions) AS share
FROM interactions GROUP BY rating
"""

ACTIVITY_BUCKETS_SQL = """
WITH per_user AS (
  SELECT user_id, COUNT(*) AS n FROM interactions
  WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating > 0 GROUP BY user_id
)
SELECT CAST(floor(log2(n) + 1e-9) AS INTEGER) AS bucket, COUNT(*) AS n_users, SUM(n) AS n_rows,
       MIN(n) AS min_rows, MAX(n) AS max_rows
FROM per_user GROUP BY 1
"""

POPULAR_BOOKS_SQL = """
WITH per_book AS (
  SELECT book_id, COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_ratings,
         COUNT(DISTINCT user_id) AS n_readers,
         avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
  FROM interactions WHERE book_id IS NOT NULL GROUP BY book_id
)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, book_id ASC) AS INTEGER) AS rank,
       book_id, n_ratings, n_readers, avg_rating
FROM per_book QUALIFY rank <= 100
"""

HOT_KEYS_SQL = """
WITH total AS (SELECT COUNT(*) AS n FROM interactions),
u AS (SELECT 'user_id' AS "column", user_id AS value, COUNT(*) AS n_rows FROM interactions
      WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT 'book_id' AS "column", book_id AS value, COUNT(*) AS n_rows FROM interactions
      WHERE book_id IS NOT NULL GROUP BY book_id),
ranked AS (
  SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, value ASC) AS INTEGER) AS rank,
         value, n_rows
  FROM (SELECT * FROM u UNION ALL SELECT * FROM b)
)
SELECT "column", rank, value, n_rows, n_rows / (SELECT n FROM total) AS share FROM ranked WHERE rank <= 10
"""

QUALITY_PROFILE_SQL = """
WITH t AS (SELECT * FROM interactions),
n AS (SELECT COUNT(*) AS n FROM t),
u AS (SELECT DISTINCT user_id_csv FROM user_id_map),
b AS (SELECT DISTINCT book_id_csv FROM book_id_map)
SELECT 'user_id' AS "column", (SELECT n FROM n) AS n_rows, COUNT(*) FILTER (WHERE user_id IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND CAST(user_id AS VARCHAR) NOT IN (SELECT user_id_csv FROM u)) AS n_invalid
FROM t
UNION ALL
SELECT 'book_id', (SELECT n FROM n), COUNT(*) FILTER (WHERE book_id IS NULL),
       COUNT(*) FILTER (WHERE book_id IS NOT NULL AND CAST(book_id AS VARCHAR) NOT IN (SELECT book_id_csv FROM b))
FROM t
UNION ALL
SELECT 'is_read', (SELECT n FROM n), COUNT(*) FILTER (WHERE is_read IS NULL),
       COUNT(*) FILTER (WHERE is_read NOT IN (0, 1)) FROM t
UNION ALL
SELECT 'rating', (SELECT n FROM n), COUNT(*) FILTER (WHERE rating IS NULL),
       COUNT(*) FILTER (WHERE rating < 0 OR rating > 5) FROM t
UNION ALL
SELECT 'is_reviewed', (SELECT n FROM n), COUNT(*) FILTER (WHERE is_reviewed IS NULL),
       COUNT(*) FILTER (WHERE is_reviewed NOT IN (0, 1)) FROM t
UNION ALL
SELECT 'row', (SELECT n FROM n), 0,
       (SELECT n FROM n) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t))
"""

EXTERNAL_ID_LOG_SQL = """
SELECT u.user_id AS user_ext, b.book_id AS book_ext, i.is_read, i.rating, i.is_reviewed
FROM interactions i
JOIN (SELECT DISTINCT user_id_csv, user_id FROM user_id_map) u ON u.user_id_csv = CAST(i.user_id AS VARCHAR)
JOIN (SELECT DISTINCT book_id_csv, book_id FROM book_id_map) b ON b.book_id_csv = CAST(i.book_id AS VARCHAR)
"""

GENRE_SUMMARY_SQL = """
WITH votes AS (
  SELECT book_id, """ + ", ".join(
    f"SUM(genres.{g}) AS {g}"
    for g in ("children", "comics", "fantasy", "fiction", "history", "mystery", "nonfiction", "poetry",
              "romance", "young_adult")
) + """
  FROM book_genres GROUP BY book_id
),
dominant AS (
  SELECT book_id AS external_id,
    CASE WHEN COALESCE(children, comics, fantasy, fiction, history, mystery, nonfiction, poetry, romance,
                       young_adult) IS NULL THEN 'none'
    ELSE CASE """ + " ".join(
    f"WHEN COALESCE({g}, 0) = GREATEST(COALESCE(children, 0), COALESCE(comics, 0), COALESCE(fantasy, 0), "
    f"COALESCE(fiction, 0), COALESCE(history, 0), COALESCE(mystery, 0), COALESCE(nonfiction, 0), "
    f"COALESCE(poetry, 0), COALESCE(romance, 0), COALESCE(young_adult, 0)) THEN '{g}'"
    for g in ("children", "comics", "fantasy", "fiction", "history", "mystery", "nonfiction", "poetry",
              "romance", "young_adult")
) + """ END END AS genre
  FROM votes
),
lookup AS (
  SELECT DISTINCT CAST(book_id_csv AS BIGINT) AS book_id, book_id AS external_id
  FROM book_id_map WHERE regexp_full_match(book_id_csv, '[0-9]+')
),
book_genre AS (SELECT l.book_id, d.genre FROM lookup l JOIN dominant d USING (external_id))
SELECT COALESCE(g.genre, 'unknown') AS genre, COUNT(*) AS n_ratings, COUNT(DISTINCT i.user_id) AS n_readers,
       avg(i.rating) AS avg_rating
FROM interactions i LEFT JOIN book_genre g ON g.book_id = i.book_id
WHERE i.book_id IS NOT NULL AND i.rating BETWEEN 1 AND 5
GROUP BY 1
"""

READER_GENRE_AFFINITY_SQL = GENRE_SUMMARY_SQL[: GENRE_SUMMARY_SQL.index("SELECT COALESCE(g.genre")] + """
SELECT i.user_id, COALESCE(g.genre, 'unknown') AS genre, COUNT(*) AS n_rated,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY i.user_id) AS share
FROM interactions i LEFT JOIN book_genre g ON g.book_id = i.book_id
WHERE i.user_id IS NOT NULL AND i.book_id IS NOT NULL AND i.rating BETWEEN 1 AND 5
GROUP BY 1, 2
"""

FACTOR_NORMS_SQL = """
WITH factors AS (
  SELECT 'user' AS side, features FROM user_factors UNION ALL SELECT 'book', features FROM book_factors
),
norms AS (
  SELECT side, CASE WHEN len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
                    THEN sqrt(list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) END AS norm
  FROM factors
),
placed AS (
  SELECT side, norm, row_number() OVER (PARTITION BY side ORDER BY norm) AS pos, COUNT(*) OVER (PARTITION BY side) AS n
  FROM norms WHERE norm IS NOT NULL
),
totals AS (
  SELECT side, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE norm IS NULL) AS n_invalid,
         COUNT(*) FILTER (WHERE norm = 0) AS n_zero
  FROM norms GROUP BY side
),
spread AS (
  SELECT side, MIN(norm) AS min_norm, """ + ", ".join(
    f"MIN(norm) FILTER (WHERE 100 * pos >= {p} * n) AS p{p:02d}" for p in NORM_PERCENTS
) + """, MAX(norm) AS max_norm, avg(norm) AS mean_norm
  FROM placed GROUP BY side
)
SELECT s.side, COALESCE(n_rows, 0) AS n_rows, COALESCE(n_invalid, 0) AS n_invalid, COALESCE(n_zero, 0) AS n_zero,
       spread.* EXCLUDE (side)
FROM (VALUES ('user'), ('book')) s(side) LEFT JOIN totals USING (side) LEFT JOIN spread USING (side)
"""

"""Rated-row selection, cohorts and the alternating holdout.

A reader with at least ``min_rated`` rated rows is eligible. Eligible readers
are hashed into train / validation / test cohorts. Validation and test readers
hold out alternate rows in (book_id, rating) order: validation readers the odd
positions, test readers the even ones; the other half joins training.

Skew: one account may hold a large share of all rows, many of them repeats of
the same (book, rating). Book-id blocks therefore split a heavy reader's rows
across tasks, which first collapse them into (user, book, rating) groups with
a count and compute positions on those groups. Rows are only re-expanded at the end, so no task ever sorts one
reader's raw history. The number of tasks follows the number of rows, so that
a task needs the same memory however long the log is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrec.functions.hashing import unit_hash

SPLIT_SALT = "split"
MIN_RATED = 11
# a block of so many book ids still sorts quickly, and most readers' books are in few blocks
BOOK_BLOCK_BITS = 20
ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 100_000


def rated_only(interactions: DataFrame) -> DataFrame:
    """Rows with a star rating (> 0), flags dropped; null ids are kept."""
    return interactions.where(F.col("rating") > 0).select("user_id", "book_id", "rating")


def rated_rows(interactions: DataFrame) -> DataFrame:
    """Rated rows with both ids present: the input of every split."""
    return interactions.where(
        F.col("user_id").isNotNull() & F.col("book_id").isNotNull() & (F.col("rating") > 0)
    ).select("user_id", "book_id", "rating")


def rating_groups(rated: DataFrame) -> DataFrame:
    """(user_id, book_id, rating, c): identical rated rows collapsed with a count."""
    return rated.groupBy("user_id", "book_id", "rating").agg(F.count(F.lit(1)).alias("c"))


def active_users_from_groups(groups: DataFrame, min_rated: int = MIN_RATED) -> DataFrame:
    return (
        groups.groupBy("user_id")
        .agg(F.sum("c").alias("n_rated"))
        .where(F.col("n_rated") >= min_rated)
    )


def active_users(interactions: DataFrame, min_rated: int = MIN_RATED) -> DataFrame:
    """Readers with at least ``min_rated`` rated rows (repeats counted): user_id, n_rated."""
    return active_users_from_groups(rating_groups(rated_rows(interactions)), min_rated)


def with_cohort(rows: DataFrame, seed: int = 42, train_frac: float = 0.6, val_frac: float = 0.2) -> DataFrame:
    """Add the ``cohort`` of each row's reader (the hash is computed once per row)."""
    cohort = (
        F.when(F.col("_u") < F.lit(train_frac), F.lit("train"))
        .when(F.col("_u") < F.lit(train_frac + val_frac), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return rows.withColumn("_u", unit_hash(SPLIT_SALT, seed, F.col("user_id"))).withColumn("cohort", cohort).drop("_u")


def assign_cohorts(users: DataFrame, seed: int = 42, train_frac: float = 0.6, val_frac: float = 0.2) -> DataFrame:
    """user_id, cohort for each given user."""
    return with_cohort(users.select("user_id"), seed, train_frac, val_frac)


def split_tasks(interactions: DataFrame) -> int:
    """How many tasks place the rows of ``interactions``."""
    n_rows = interactions.count()
    parallelism = interactions.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(n_rows / ROWS_PER_TASK), min(parallelism, n_rows // MIN_ROWS_PER_TASK))


def reader_blocks(rated: DataFrame, block_bits: int = BOOK_BLOCK_BITS) -> DataFrame:
    """user_id, blk, blk_start, n_rated: how many of the reader's rows come before this block of
    book ids, and how many there are in all."""
    blocks = rated.groupBy("user_id", F.shiftright("book_id", block_bits).alias("blk")).agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("user_id").orderBy("blk")
    return blocks.select(
        "user_id", "blk",
        F.coalesce(F.sum("n").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("blk_start"),
        F.sum("n").over(own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_rated"),
    )


def placed_groups(interactions: DataFrame, blocks: DataFrame, block_bits: int = BOOK_BLOCK_BITS) -> DataFrame:
    """The rating groups in ``blocks`` with its columns and ``start``: how many of the
    reader's rows come before the group in (book_id, rating) order.

    Offsets are summed in two levels, per (user, book-id block) and then within
    a block, so a heavy reader is spread over many window partitions.
    """
    rated = rated_rows(interactions).withColumn("blk", F.shiftright("book_id", block_bits))
    in_block = Window.partitionBy("user_id", "blk").orderBy("book_id", "rating").rowsBetween(Window.unboundedPreceding, -1)
    # grouping, window and join all take the rows as they are dealt here: one shuffle and one sort
    dealt = rated.repartition(split_tasks(interactions), "user_id", "blk")
    groups = dealt.groupBy("user_id", "blk", "book_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    return (
        groups.withColumn("in_blk", F.coalesce(F.sum("c").over(in_block), F.lit(0)))
        .join(blocks, ["user_id", "blk"])
        .withColumn("start", (F.col("blk_start") + F.col("in_blk")).cast("long"))
        .drop("blk", "blk_start", "in_blk")
    )


def _odd_positions(start: Column, count: Column) -> Column:
    """How many of the positions start+1 .. start+count are odd."""
    def upto(n: Column) -> Column:
        return F.floor((n + 1) / 2)

    return (upto(start + count) - upto(start)).cast("long")


def number_within_user(interactions: DataFrame, block_bits: int = BOOK_BLOCK_BITS) -> DataFrame:
    """user_id, book_id, rating, rn: each reader's rated rows numbered 1..n in
    (book_id, rating) order."""
    groups = placed_groups(interactions, reader_blocks(rated_rows(interactions), block_bits), block_bits)
    numbered = groups.select(
        "user_id",
        "book_id",
        "rating",
        F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("c"))).alias("rn"),
    )
    return numbered.withColumn("rn", F.col("rn").cast("int"))


def eligible_blocks(interactions: DataFrame, seed: int = 42, min_rated: int = MIN_RATED,
                    block_bits: int = BOOK_BLOCK_BITS) -> DataFrame:
    """The blocks of eligible readers with their cohort."""
    blocks = reader_blocks(rated_rows(interactions), block_bits)
    return with_cohort(blocks.where(F.col("n_rated") >= min_rated).drop("n_rated"), seed)


def held_out_rows(interactions: DataFrame, blocks: DataFrame, block_bits: int = BOOK_BLOCK_BITS) -> DataFrame:
    """One row per rated row of the readers in ``blocks``: user_id, book_id, rating, cohort, held_out.

    held_out is true at a validation reader's odd positions and a test
    reader's even positions.
    """
    groups = placed_groups(interactions, blocks, block_bits)
    odd, cohort = _odd_positions(F.col("start"), F.col("c")), F.col("cohort")
    n_held = F.when(cohort == "val", odd).when(cohort == "test", F.col("c") - odd).otherwise(F.lit(0))
    columns = ["user_id", "book_id", "rating", "cohort"]
    rows = groups.select(*columns, n_held.alias("n_held"), F.explode(F.sequence(F.lit(1), F.col("c").cast("int"))).alias("i"))
    return rows.select(*columns, (F.col("i") <= F.col("n_held")).alias("held_out"))


def half_holdout(interactions: DataFrame, seed: int = 42, min_rated: int = MIN_RATED,
                 block_bits: int = BOOK_BLOCK_BITS) -> DataFrame:
    """Rated rows of validation and test readers with ``held_out``:
    user_id, book_id, rating, cohort, held_out."""
    blocks = eligible_blocks(interactions, seed, min_rated, block_bits).where(F.col("cohort") != "train")
    return held_out_rows(interactions, blocks, block_bits)


def split_ratings(interactions: DataFrame, seed: int = 42, min_rated: int = MIN_RATED,
                  block_bits: int = BOOK_BLOCK_BITS) -> DataFrame:
    """One row per rated row of an eligible reader: user_id, book_id, rating, split.

    Train readers' rows are 'train'. A validation reader's odd positions are
    'val' and a test reader's even positions 'test'; their other rows are
    'train'. Readers with fewer than ``min_rated`` rated rows appear nowhere.
    """
    rows = held_out_rows(interactions, eligible_blocks(interactions, seed, min_rated, block_bits), block_bits)
    return rows.select(
        "user_id", "book_id", "rating", F.when(F.col("held_out"), F.col("cohort")).otherwise(F.lit("train")).alias("split")
    )

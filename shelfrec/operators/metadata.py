"""Book metadata: genre votes, external id maps and labelled factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrec.functions.genres import GENRES, dominant_genre
from shelfrec.functions.parsing import parse_digits_id
from shelfrec.session import ensure_checkpoint_dir


def summed_votes(book_genres: DataFrame, genres=GENRES) -> DataFrame:
    """book_id and one summed vote column per genre.

    Rows with the same book_id add field by field; a field null in every row
    stays null (``sum`` skips nulls) and a null struct adds nothing.
    """
    return book_genres.groupBy("book_id").agg(
        *[F.sum(F.col("genres").getField(g)).alias(g) for g in genres]
    )


def dominant_genres(book_genres: DataFrame, genres=GENRES) -> DataFrame:
    """book_id, genre: the most-voted genre, 'none' when there are no votes."""
    votes = summed_votes(book_genres, genres)
    return votes.select("book_id", dominant_genre({g: F.col(g) for g in genres}, genres).alias("genre"))


def book_id_lookup(book_id_map: DataFrame) -> DataFrame:
    """book_id (numeric), external_id: usable map rows, each pair once.

    A row is usable when book_id_csv is a non-empty run of ASCII digits;
    other rows are dropped without error.
    """
    return (
        book_id_map.select(parse_digits_id(F.col("book_id_csv")).alias("book_id"), F.col("book_id").alias("external_id"))
        .where(F.col("book_id").isNotNull())
        .distinct()
    )


def labelled_factors(book_genres: DataFrame, book_id_map: DataFrame, book_factors: DataFrame) -> DataFrame:
    """id, genre, features: factor rows labelled with their dominant genre.

    Genre votes are keyed by the external id and re-keyed to the numeric id
    through the map (exact text match). Books missing from any of the three
    tables vanish. Everything stays in one plan: no driver-side staging.
    """
    genres = dominant_genres(book_genres).withColumnRenamed("book_id", "external_id")
    lookup = book_id_lookup(book_id_map)
    keyed = genres.join(lookup, "external_id").select(F.col("book_id").alias("id"), "genre")
    return book_factors.join(keyed, "id").select("id", "genre", "features")


def flatten_factors(factors: DataFrame, rank: int = 10) -> DataFrame:
    """id, f0..f{rank-1}: element i of features (null past the end)."""
    return factors.select(
        "id", *[F.get(F.col("features"), i).cast("float").alias(f"f{i}") for i in range(rank)]
    )


def dense_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``dense_id`` = 1 + the number of rows with a smaller id (ids unique).

    Rows are sorted in ranges of about equal size, whatever gaps the ids have, and numbered
    within their range. All that the tasks share is the number of rows in each range. The
    sorted rows are checkpointed, as Spark may choose other ranges when it sorts again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(id_col).sortWithinPartitions(id_col).withColumns({
        "_range": F.spark_partition_id(),
        # the lower 33 bits count the rows of a task
        "_place": F.monotonically_increasing_id().bitwiseAND(2**33 - 1),
    }).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_range").withColumn(
        "dense_id", (F.col("_offset") + F.col("_place") + 1).cast("int")
    ).drop("_range", "_place", "_offset")

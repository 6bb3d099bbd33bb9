"""Typed access to the input tables of a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. The schemas
below are what the jobs rely on; reading with them keeps column types
stable even if a writer changes its physical types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfrec.functions.genres import GENRES

INTERACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
    ]
)

INTERACTION_CSV = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SHELF_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

USER_ID_MAP = T.StructType(
    [T.StructField("user_id_csv", T.StringType()), T.StructField("user_id", T.StringType())]
)

BOOK_ID_MAP = T.StructType(
    [T.StructField("book_id_csv", T.StringType()), T.StructField("book_id", T.StringType())]
)

GENRE_VOTES = T.StructType([T.StructField(g, T.LongType()) for g in GENRES])

BOOK_GENRES = T.StructType(
    [T.StructField("book_id", T.StringType()), T.StructField("genres", GENRE_VOTES)]
)

FACTORS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

SCHEMAS = {
    "interactions": INTERACTIONS,
    "interaction_csv": INTERACTION_CSV,
    "shelf_events": SHELF_EVENTS,
    "user_id_map": USER_ID_MAP,
    "book_id_map": BOOK_ID_MAP,
    "book_genres": BOOK_GENRES,
    "book_factors": FACTORS,
    "user_factors": FACTORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_genre_votes_json(spark: SparkSession, path: str) -> DataFrame:
    """Genre votes stored as JSON lines (``{"book_id": ..., "genres": {...}}``),
    read with the fixed nested schema so fields bind by name, not by the order
    schema inference would give them."""
    return spark.read.schema(BOOK_GENRES).json(path)

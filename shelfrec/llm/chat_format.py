"""Chat formatting of conversation logs that hold cumulative snapshots.

A service that logs the whole conversation after every reply leaves each
conversation many times, every copy a prefix of the next. Rolling hashes over the
turns identify such prefixes, and an anti-join keeps the longest version alone
before it is rendered for training.

Only built-in DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.llm.common import Workspace
from shelfrec.sources.tables import read_table

SEGMENT_TURNS = 256


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add position (from 1) and prefix, a hash of all turns up to this one.

    A prefix's hash is the exact sum of hashes of its turns with their positions.
    Sums are made within segments of turn numbers first and then over segments, so
    a conversation of any length is spread over many tasks.
    """
    segment = F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(-(1 << 40)))
    turns = turns.withColumn("segment", segment)
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("conv_id", "segment").orderBy("turn", "role", "text")

    sizes = turns.groupBy("conv_id", "segment").agg(F.count("*").alias("size"))
    sizes = sizes.select("conv_id", "segment", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = turns.join(sizes, ["conv_id", "segment"]).withColumn(
        "position", F.col("before") + F.row_number().over(order)
    )
    hashed = F.xxhash64("position", F.isnull("role"), "role", F.isnull("text"), "text").cast("decimal(20,0)")
    placed = placed.drop("before").withColumn("hash", hashed)
    sums = placed.groupBy("conv_id", "segment").agg(F.sum("hash").alias("total"))
    zero = F.lit(0).cast("decimal(38,0)")
    sums = sums.select("conv_id", "segment",
                       F.coalesce(F.sum("total").over(earlier).cast("decimal(38,0)"), zero).alias("before"))
    running = Window.partitionBy("conv_id", "segment").orderBy("position")
    prefix = (F.col("before") + F.sum("hash").over(running)).cast("decimal(38,0)")
    return placed.join(sums, ["conv_id", "segment"]).withColumn("prefix", prefix).drop("before", "hash")


def longest_conversations(hashed: DataFrame) -> DataFrame:
    """Conversations that no longer one starts with: conv_id, n_turns, n_logged.

    Of equal conversations the smallest conv_id stays; n_logged counts them.
    """
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct("position", "prefix")).alias("end"))
    ends = ends.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    ends = ends.select("conv_id", "n_logged", "end.*")
    holders = hashed.groupBy("position", "prefix").agg(F.count("*").alias("holders"))
    # more conversations pass through here than end here
    longer = holders.join(ends, ["position", "prefix"]).where("holders > n_logged").select("position", "prefix")
    return ends.join(longer, ["position", "prefix"], "left_anti").select(
        "conv_id", F.col("position").alias("n_turns"), "n_logged"
    )


def format_conversations(conversations: DataFrame, work: Workspace) -> DataFrame:
    """Render the longest version of each conversation (conv_id, turn, role, text).

    Returns conv_id, segment, n_turns, n_logged and text. Segments of up to 256 turn
    numbers follow each other, so no row grows without bound; most conversations
    have one. Rows that repeat a turn exactly count once; turns with one number
    follow each other by role and text. A null turn number comes first, a null role
    is rendered as ``unknown`` and a null text as empty. Rows without a conv_id are
    left out. Whatever looks like a turn mark in a text or role is broken up by spaces.
    """
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    ).where("conv_id IS NOT NULL").distinct()
    hashed = work.keep(prefix_hashes(turns), "turns")
    longest = work.keep(longest_conversations(hashed), "longest")
    role, plain = (F.regexp_replace(F.coalesce(column, F.lit(absent)), r"<\|(im_start|im_end)\|>", "<| $1 |>")
                   for column, absent in (("role", "unknown"), ("text", "")))
    rendered = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), plain, F.lit("<|im_end|>\n"))
    parts = F.sort_array(F.collect_list(F.struct("position", rendered.alias("text"))))
    segments = hashed.join(longest.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id", "segment").agg(
        F.min("position").alias("first"), F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text")
    )
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("first")) - 1
    return segments.withColumn("segment", number).join(longest, "conv_id").select(
        "conv_id", "segment", "n_turns", "n_logged", "text"
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training text of the whole conversations table."""
    return format_conversations(read_table(spark, sf_dir, "conversations"), Workspace(spark, "chat"))

"""Hard negatives by filtering on segment summaries.

For training by contrast, an anchor vector needs positives, the rows of its label that
score highest, and hard negatives, the rows of other labels that score almost as high
as a positive. The score is the inner product.

Each vector is cut into segments, and for each segment the mean m and the deviation d
are stored. A segment of length L adds L * (m1 * m2 + c) to a score, where c lies
between -d1 * d2 and d1 * d2. This bounds every score from above and below. Segments are
halved level by level, which narrows the bounds, and only rows that may still count for
one of the anchors at hand are scored in full.

Anchors and rows are dealt into blocks by a hash of their id, and each pair of blocks
meets in one task, which returns a few rows for each anchor. So no task grows with the
table, whatever share of it one label or one vector holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrec.llm.common import Workspace
from shelfrec.llm.vector_blocks import exact_product, fixed_point, matrix
from shelfrec.session import ship_package

BLOCK_ROWS = 131_072
MIN_BLOCK_ROWS = 2_048
ANCHORS_AT_ONCE = 64
ROWS_AT_ONCE = 8_192
LEVELS = 5
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
BLOCK = ["dimension", "anchor_block", "row_block"]


class Block:
    """Distinct rows of a block; of rows that share an id, the first by label and vector."""

    def __init__(self, table: pa.Table, dimension: int) -> None:
        ids, labels = table["vec_id"].to_numpy(), np.array(table["label"].to_pylist(), dtype=str)
        vectors = matrix(table["x"], dimension)
        self.places = np.arange(len(ids))
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            self.places = order[np.unique(ids[order], return_index=True)[1]]
        self.ids, self.labels, self.vectors = ids[self.places], labels[self.places], vectors[self.places]


def segment_summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the mean and deviation of every segment, times the root of its length."""
    levels = []
    for level in range(LEVELS):
        count = min(2**level, vectors.shape[1])
        parts = np.array_split(vectors.astype(np.float64), count, axis=1) if count else []
        levels.append(tuple(
            np.column_stack([np.empty((len(vectors), 0)), *(measure(p, axis=1) * math.sqrt(p.shape[1]) for p in parts)])
            for measure in (np.mean, np.std)
        ))
    return levels


def possible_rows(anchors: list, rows: list, low: np.ndarray, high: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Those of ``places`` whose bounds meet the range from low to high of at least one anchor."""
    for (anchor_means, anchor_spreads), (row_means, row_spreads) in zip(anchors, rows, strict=True):
        middle = anchor_means @ row_means[places].T
        # bounds are rounded, scores are not
        reach = anchor_spreads @ row_spreads[places].T + 1 + 1e-9 * np.abs(middle)
        reach *= 1 + 1e-9
        places = places[((middle + reach >= low[:, None]) & (middle - reach <= high[:, None])).any(0)]
    return places


def _searches(same_label: bool, count: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """A task that answers the searches of an anchor block on a row block.

    An anchor has one search for each entry of its lists ``low`` and ``high``: the
    ``count`` highest scores in that range, ties by smaller id.
    """

    def answers(key: tuple, anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        dimension = key[0].as_py()
        anchors, rows = Block(anchor_table, dimension), Block(row_table, dimension)
        limits = [[anchor_table[side].to_pylist()[i] for i in anchors.places] if len(anchor_table) else []
                  for side in ("low", "high")]
        width = max(map(len, limits[0]), default=0)
        # an absent search has an empty range
        low = np.array([x + [HIGHEST] * (width - len(x)) for x in limits[0]], np.int64).reshape(-1, width)
        high = np.array([x + [LOWEST] * (width - len(x)) for x in limits[1]], np.int64).reshape(-1, width)
        scores = np.full((*low.shape, count), LOWEST, np.int64)
        found = np.full((*low.shape, count), HIGHEST, np.int64)
        order = np.argsort(anchors.labels, kind="stable")
        labels, starts = np.unique(anchors.labels[order], return_index=True)
        groups = [(label, group[i : i + ANCHORS_AT_ONCE])
                  for label, group in zip(labels, np.split(order, starts[1:]), strict=True)
                  for i in range(0, len(group), ANCHORS_AT_ONCE)] if width else []
        anchor_levels = segment_summaries(anchors.vectors)
        for begin in range(0, len(rows.ids), ROWS_AT_ONCE):
            part = slice(begin, begin + ROWS_AT_ONCE)
            ids, vectors = rows.ids[part], rows.vectors[part]
            row_levels = segment_summaries(vectors)
            for label, group in groups:
                places = possible_rows(
                    [(m[group], d[group]) for m, d in anchor_levels], row_levels,
                    low[group].min(1), high[group].max(1), np.flatnonzero((rows.labels[part] == label) == same_label),
                )
                exact = exact_product(anchors.vectors[group], vectors[places].T).astype(np.int64)
                others = anchors.ids[group][:, None] != ids[places]
                for search in range(width):
                    fits = others & (exact >= low[group, search, None]) & (exact <= high[group, search, None])
                    for i in np.flatnonzero(fits.any(1)):
                        at = group[i], search
                        all_scores = np.concatenate([scores[at], exact[i, fits[i]]])
                        all_ids = np.concatenate([found[at], ids[places[fits[i]]]])
                        best = np.lexsort((all_ids, -all_scores))[:count]
                        scores[at], found[at] = all_scores[best], all_ids[best]
                        # only rows that reach the last place count from here on
                        low[at] = max(low[at], scores[at][-1])
        anchor, search, place = np.nonzero(scores > LOWEST)
        return pa.table({
            "anchor_id": anchors.ids[anchor], "search": search.astype(np.int32),
            "found_id": found[anchor, search, place], "score": scores[anchor, search, place],
        })

    return answers


def _answer(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same_label: bool, count: int) -> DataFrame:
    """anchor_id, search, rank, found_id, score: the answers over all row blocks."""

    def dealt(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        # columns of their own, as both sides come from one table
        return frame.select(*(F.col(c).alias(c) for c in frame.columns)).withColumns({
            own: F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))),
        }).groupBy(*BLOCK)

    best = (
        dealt(anchors, "anchor_block", blocks[0], "row_block", blocks[1])
        .cogroup(dealt(rows, "row_block", blocks[1], "anchor_block", blocks[0]))
        .applyInArrow(_searches(same_label, count), "anchor_id long, search int, found_id long, score long")
    )
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "found_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, work: Workspace, n_positives: int = 5,
                        n_negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of the anchors among ``vectors`` (vec_id, embedding, label).

    Components are first turned into whole numbers, floor(scale * component), so that
    scores are exact. An anchor's positives are the ``n_positives`` other rows of its
    label with the highest scores. Each positive's negatives are the ``n_negatives``
    highest rows of other labels that score at most as high as the positive and at
    least ``least_percent`` of it. Ties go to the smaller id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. A
    positive without such rows has none here; neither has one with a negative score.

    Rows without id, label or vector take no part, nor do vectors with a null, NaN,
    infinite or too large component. Vectors are compared with those of their own length.
    Repeated rows count once; of different rows with one id, the first by label (as
    text) and vector counts. Scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = work.keep(
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
            fixed_point(F.col("embedding"), scale).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ).dropna(subset=["vec_id", "label", "x"]).withColumn("dimension", F.size("x")),
        "rows",
    )
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    # smaller blocks of rows, as far as there are cores for them
    blocks = (max(1, math.ceil(n_anchors / BLOCK_ROWS)),
              max(1, math.ceil(n_rows / BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, n_rows // MIN_BLOCK_ROWS)))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    whole = anchors.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))})
    positives = work.keep(_answer(whole, rows, blocks, True, n_positives).select(
        "anchor_id", (F.col("rank") - 1).alias("search"), F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    ), "positives")
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    ranges = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("search", least.alias("low"), F.col("positive_score").alias("high")))).alias("ranges")
    )
    ranged = anchors.join(ranges, "vec_id").withColumns({"low": F.col("ranges.low"), "high": F.col("ranges.high")})
    return _answer(ranged.drop("ranges"), rows, blocks, False, n_negatives).join(positives, ["anchor_id", "search"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )

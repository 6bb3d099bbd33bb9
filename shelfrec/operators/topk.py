"""Exact top-k by inner product, blocked for scale.

Scoring every query against every item as rows would materialise
|queries| x |items| rows. Instead queries are dealt into blocks by a hash of
their id, and each block meets all items in one task. The items arrive in packs,
from the longest vector down, and are scored with NumPy as they come, so a task
holds its queries' best items and a few packs, however many items there are. Its
lists are final: nothing is merged or shuffled after scoring.

Replication is explicit: every item is copied once per query block, and the
number of blocks follows from the number of queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrec.functions.vectors import squared_norm
from shelfrec.session import ship_package

# Every item is copied once per query block, so query blocks are large; inside
# a block, QUERIES_AT_ONCE x ITEMS_AT_ONCE scores are alive at a time.
QUERY_BLOCK_ROWS = 16384
MIN_QUERY_BLOCK_ROWS = 128
QUERIES_AT_ONCE = 256
ITEMS_AT_ONCE = 8192
SCORES_TOGETHER = 16

# what a task reads, in this order
EXCLUDED, QUERIES, ITEMS = range(3)

RESULT_COLUMNS = "qid long, pos int, iid long, score double"
PACKED_COLUMNS = "qid long, iids array<long>, scores array<double>"

def fixed_order_scores(queries: np.ndarray, items: np.ndarray, metric: str = "dot") -> np.ndarray:
    """Score matrix with every entry summed in index order.

    A pair scored in different blocks must get the identical value (so
    repeats can be recognised and ties ordered consistently); a BLAS product
    sums in a shape-dependent order, so the sum is spelled out per dimension.
    ``dot`` gives inner products, ``euclidean`` negative squared distances.
    """
    dim = queries.shape[1]
    if metric == "dot":
        out = np.multiply.outer(queries[:, 0], items[:, 0])
        for j in range(1, dim):
            out += np.multiply.outer(queries[:, j], items[:, j])
        return out
    diff = np.subtract.outer(queries[:, 0], items[:, 0])
    out = diff * diff
    for j in range(1, dim):
        diff = np.subtract.outer(queries[:, j], items[:, j])
        out += diff * diff
    return -out


def paired_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the vectors in equal rows, summed in index order too."""
    out = left[:, 0] * right[:, 0]
    for j in range(1, left.shape[1]):
        out += left[:, j] * right[:, j]
    return out


def top_k_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Per row of ``scores``, the column indices of the k best: score
    descending, ties by smaller id. Rows with NaN scores keep no NaN column."""
    out = []
    n = scores.shape[1]
    for row in scores:
        valid = ~np.isnan(row)
        if k < n:
            kth = np.partition(np.where(valid, row, -np.inf), n - k)[n - k]
            cand = np.nonzero(valid & (row >= kth))[0]
        else:
            cand = np.nonzero(valid)[0]
        order = np.lexsort((ids[cand], -row[cand]))
        out.append(cand[order[:k]])
    return out


def reaching(scores: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the scores that are no lower than ``least`` of their row.

    Few are, so only the highest of each SCORES_TOGETHER scores is compared at first.
    """
    n = scores.shape[1] // SCORES_TOGETHER
    groups = scores[:, :n * SCORES_TOGETHER].reshape(len(scores), SCORES_TOGETHER, n)
    # a NaN hides the other scores of its group
    rows, places = np.nonzero(~(groups.max(axis=1) < least[:, None]))
    found, steps = np.nonzero(groups[rows, :, places] >= least[rows, None])
    last_rows, last = np.nonzero(scores[:, n * SCORES_TOGETHER:] >= least[:, None])
    return (np.concatenate([rows[found], last_rows]),
            np.concatenate([steps * n + places[found], n * SCORES_TOGETHER + last]))


class BestLists:
    """The ``k`` best items of each query among all items added so far.

    A fast matrix product finds the items that may enter a list; only these get the score
    summed in index order, which decides. Ties go to the smaller id, and items with a NaN
    score are left out.
    """

    def __init__(self, queries: np.ndarray, k: int) -> None:
        # rows are kept as 16-bit numbers, which sort in linear time
        assert len(queries) < 2**15
        self.queries, self.k = queries, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.least = np.full(len(queries), -np.inf)
        self.found = [(np.empty(0, np.int16), np.empty(0, np.int64), np.empty(0))]
        self.n_kept = 0
        # single precision neither overflows nor loses small vectors in this range
        usual = (self.lengths == 0) | ((self.lengths > 1e-15) & (self.lengths < 1e15))
        self.fast = bool(usual.all())

    def add(self, items: np.ndarray, ids: np.ndarray, longest: float,
            excluded: tuple[np.ndarray, np.ndarray] | None = None) -> int:
        """Look at more items, none longer than ``longest``, and return the number of pairs scored.

        No score exceeds the product of both lengths, so queries whose k-th best score is
        higher are left out. ``excluded`` names pairs by their rows in ``queries`` and ``items``.
        """
        with np.errstate(invalid="ignore"):
            reach = self.lengths * longest * (1 + 1e-9)
        asked = np.flatnonzero(~(reach < self.least))
        if not len(asked):
            return 0
        kind = np.float32 if self.fast and 1e-15 < longest < 1e15 else np.float64
        about = self.queries[asked].astype(kind) @ items.astype(kind).T
        if excluded is not None:
            rows, columns = excluded
            known = np.isin(rows, asked)
            about[np.searchsorted(asked, rows[known]), columns[known]] = np.nan
        # what rounding may add to or take from a score
        margin = reach[asked] * (items.shape[1] + 8) * np.finfo(kind).eps
        margin[~np.isfinite(margin)] = np.inf
        least = self.least[asked]
        if self.k < len(ids) and np.isneginf(least).any():
            place = len(ids) - self.k
            kth = np.partition(np.where(np.isnan(about), -np.inf, about), place, axis=1)[:, place]
            least = np.fmax(least, kth - margin)
        rows, columns = reaching(about, (least - margin).astype(kind))
        rows = asked[rows]
        scores = paired_scores(self.queries[rows], items[columns])
        entering = scores >= self.least[rows]
        self.found.append((rows[entering].astype(np.int16), ids[columns[entering]], scores[entering]))
        if sum(len(part[0]) for part in self.found[1:]) > self.n_kept // 2:
            self._trim()
        return about.size

    def _trim(self) -> np.ndarray:
        """Keep the best of each query, together but in no order, and return where each query begins."""
        rows, ids, scores = map(np.concatenate, zip(*self.found, strict=True))
        order = np.argsort(rows, kind="stable")
        rows, ids, scores = rows[order], ids[order], scores[order]
        begins, kept = np.searchsorted(rows, np.arange(len(self.queries) + 1)), np.ones(len(rows), bool)
        for row in np.flatnonzero(np.diff(begins) >= self.k):
            own = slice(begins[row], begins[row + 1])
            place = own.stop - own.start - self.k
            self.least[row] = least = np.partition(scores[own], place)[place]
            kept[own] = scores[own] >= least
            n_spare = np.count_nonzero(kept[own]) - self.k
            if n_spare:
                equal = own.start + np.flatnonzero(scores[own] == least)
                kept[equal[np.argpartition(ids[equal], -n_spare)[-n_spare:]]] = False
        self.found = [(rows[kept], ids[kept], scores[kept])]
        self.n_kept = len(self.found[0][0])
        return np.searchsorted(self.found[0][0], np.arange(len(self.queries) + 1))

    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows in ``queries``, ids and scores of all lists, one after the other, best first."""
        begins = self._trim()
        rows, ids, scores = self.found[0]
        for begin, end in zip(begins, begins[1:]):
            order = begin + np.lexsort((ids[begin:end], -scores[begin:end]))
            ids[begin:end], scores[begin:end] = ids[order], scores[order]
        return rows, ids, scores


def best_items(queries: np.ndarray, items: np.ndarray, ids: np.ndarray, k: int,
               excluded: list[np.ndarray | None] | None = None) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """Each query's k best items (column numbers, and scores) and the number of pairs scored.

    Items are added to the lists from the longest vector down, ``ITEMS_AT_ONCE`` at a time.
    ``excluded`` names items to leave out.
    """
    lengths = np.nan_to_num(np.linalg.norm(items, axis=1), nan=np.inf)
    order = np.argsort(-lengths, kind="stable")
    best, n_scored = BestLists(queries, k), 0
    for begin in range(0, len(items), ITEMS_AT_ONCE):
        part = order[begin:begin + ITEMS_AT_ONCE]
        left_out = [np.flatnonzero(np.isin(ids[part], [] if names is None else names)) for names in excluded or []]
        pairs = (np.repeat(np.arange(len(left_out)), list(map(len, left_out))), np.concatenate(left_out)) if left_out else None
        n_scored += best.add(items[part], ids[part], lengths[part[0]], pairs)
    rows, found, scores = best.lists()
    bounds = np.searchsorted(rows, np.arange(1, len(queries)))
    return np.split(pd.Index(ids).get_indexer(found), bounds), np.split(scores, bounds), n_scored


def _vectors(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


class QueryBlock:
    """The queries of one task, and the pairs that their lists leave out."""

    def __init__(self, queries: list[pa.RecordBatch], excluded: list[pa.RecordBatch], k: int) -> None:
        self.qids = np.concatenate([batch["id"].to_numpy() for batch in queries])
        vectors = np.concatenate([_vectors(batch["features"], len(batch)) for batch in queries])
        self.begins = np.arange(0, len(self.qids), QUERIES_AT_ONCE)
        self.parts = [BestLists(vectors[begin:begin + QUERIES_AT_ONCE], k) for begin in self.begins]
        none = [np.empty(0, np.int64)]
        rows = pd.Index(self.qids).get_indexer(np.concatenate(none + [batch["id"].to_numpy() for batch in excluded]))
        iids = np.concatenate(none + [batch["ids"].flatten().to_numpy() for batch in excluded])[rows >= 0]
        order = np.argsort(iids, kind="stable")
        self.left_out, self.left_out_rows = iids[order], rows[rows >= 0][order]

    def add(self, items: np.ndarray, ids: np.ndarray, longest: float) -> None:
        low, high = (np.searchsorted(self.left_out, ids, side) for side in ("left", "right"))
        sizes = high - low
        columns = np.repeat(np.arange(len(ids)), sizes)
        rows = self.left_out_rows[np.arange(len(columns)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)]
        order = np.argsort(rows, kind="stable")
        rows, columns = rows[order], columns[order]
        bounds = np.searchsorted(rows, [*self.begins, len(self.qids)])
        for part, begin, first, last in zip(self.parts, self.begins, bounds, bounds[1:]):
            part.add(items, ids, longest, (rows[first:last] - begin, columns[first:last]) if last > first else None)

    def lists(self, packed: bool = False) -> Iterator[pa.RecordBatch]:
        for part, begin in zip(self.parts, self.begins, strict=True):
            rows, ids, scores = part.lists()
            if packed:
                found, begins = np.unique(rows, return_index=True)
                bounds = pa.array([*begins, len(rows)], pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(column)) for column in (ids, scores)]
                yield pa.record_batch([pa.array(self.qids[begin + found]), *lists], ["qid", "iids", "scores"])
                continue
            places = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
            yield pa.record_batch([self.qids[begin + rows], places.astype(np.int32), ids, scores], ["qid", "pos", "iid", "score"])


def _scorer(k: int, packed: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        excluded, queries, block = [], [], None
        for batch in batches:
            first, last = np.searchsorted(batch["kind"].to_numpy(), [QUERIES, ITEMS])
            if first:
                excluded.append(batch.slice(0, first))
            if last > first:
                queries.append(batch.slice(first, last - first))
            for place in range(last, len(batch) if queries else 0):
                block = block or QueryBlock(queries, excluded, k)
                pack = batch.slice(place, 1)
                ids = pack["ids"].flatten().to_numpy()
                block.add(_vectors(pack["features"], len(ids)), ids, pack["length"][0].as_py())
        if block:
            yield from block.lists(packed)

    return score


def _packer(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), rows):
                part = batch.slice(begin, rows)
                columns = [part["id"], part["features"].flatten()]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for column in columns]
                yield pa.record_batch([part["length"].slice(0, 1), *lists], ["length", "ids", "features"])

    return pack


def rank_within(df: DataFrame, group_col: str, score_col: str, id_col: str, k: int,
                pos_col: str = "pos") -> DataFrame:
    """Keep each group's k best rows by (score desc, id asc) and number them 1..k.

    Written as a window with a rank filter so Spark can apply the limit per
    partition before the shuffle (window group limit).
    """
    w = Window.partitionBy(group_col).orderBy(F.col(score_col).desc(), F.col(id_col).asc())
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= k)


def exact_top_k(queries: DataFrame, items: DataFrame, k: int,
                query_block_rows: int = QUERY_BLOCK_ROWS,
                item_block_rows: int = ITEMS_AT_ONCE,
                excluded: DataFrame | None = None, packed: bool = False) -> DataFrame:
    """Each query's k highest-scoring items by inner product.

    ``queries`` and ``items`` are factor tables ``(id, features)`` with unique
    ids. Output: qid, pos (1..min(k, items)), iid, score (double); ties go to
    the smaller item id. A query without items gives no rows. Pairs in
    ``excluded`` (qid, iid; repeats allowed) are left out of the lists. All rows
    of a query are in one partition, in order of pos. With ``packed`` there is one row
    for each list instead: qid, iids, scores.
    """
    spark = queries.sparkSession
    ship_package(spark)
    n_queries = queries.count()
    # enough query blocks to keep every core busy to the end, but none smaller than
    # MIN_QUERY_BLOCK_ROWS (each extra block copies the item side once more)
    parallelism = spark.sparkContext.defaultParallelism
    rounds = math.ceil(n_queries / (query_block_rows * parallelism))
    blocks = max(1, math.ceil(n_queries / query_block_rows), min(rounds * parallelism, n_queries // MIN_QUERY_BLOCK_ROWS))

    def block(qid: str) -> Column:
        return F.pmod(F.xxhash64(F.col(qid).cast("long")), F.lit(blocks)).cast("int").alias("block")

    vector = items.schema["features"].dataType.simpleString()
    length = F.sqrt(squared_norm(F.col("features")))
    no_length, no_id = F.lit(None).cast("double").alias("length"), F.lit(None).cast("long").alias("id")
    packs = (
        # a vector with a null has no length, and comes first like one with a NaN
        items.select(F.col("id").cast("long").alias("id"), "features", F.coalesce(length, F.lit(math.nan)).alias("length"))
        .sortWithinPartitions(F.desc("length"))
        .mapInArrow(_packer(item_block_rows), f"length double, ids array<long>, features {vector}")
    )
    dealt = packs.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(ITEMS).alias("kind"), "length", no_id, "ids", "features"
    ).unionByName(queries.select(
        block("id"), F.lit(QUERIES).alias("kind"), no_length, F.col("id").cast("long").alias("id"),
        F.lit(None).cast("array<long>").alias("ids"), F.col("features").alias("features"),
    ))
    if excluded is not None:
        dealt = dealt.unionByName(excluded.dropna(subset=["qid", "iid"]).select(
            block("qid"), F.lit(EXCLUDED).alias("kind"), no_length, F.col("qid").cast("long").alias("id"),
            F.array(F.col("iid").cast("long")).alias("ids"), F.lit(None).cast(vector).alias("features"),
        ))
    ordered = dealt.repartitionById(blocks, "block").sortWithinPartitions("kind", F.desc("length"))
    return ordered.select("kind", "length", "id", "ids", "features").mapInArrow(
        _scorer(k, packed), PACKED_COLUMNS if packed else RESULT_COLUMNS
    )

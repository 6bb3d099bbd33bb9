"""Vector operators and token counts against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfrec.llm import hard_negatives, interval_eigen, token_counts, whitening
from shelfrec.llm.common import Workspace

SCHEMA = "vec_id long, embedding array<double>, label int, EMBEDDING_x string, dimension int, x int"


def made_up_vectors(count: int, dimension: int = 6) -> list[tuple]:
    """Rows of few different values, so that scores tie, with unusable and repeated ones."""
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.3, 1.0]) for _ in range(dimension)], rng.randrange(3), "clash", 1, 2)
            for i in range(count)]
    odd: list[list[float | None] | None] = [None, [None] * dimension, [math.nan] * dimension, [math.inf] * dimension]
    rows += [(count + i, vector, 1, None, None, None) for i, vector in enumerate(odd)]
    rows += [(count + 10, [1.0] * dimension, None, None, None, None), (None, [1.0] * dimension, 1, None, None, None)]
    return [*rows, rows[0], rows[7], rows[20]]


def usable(rows: list[tuple]) -> dict[int, tuple[list[int], int]]:
    return {i: ([math.floor(256 * c) for c in v], label) for i, v, label, *_ in rows
            if None not in (i, v, label) and None not in v and all(map(math.isfinite, v))}


@pytest.mark.parametrize("small_blocks", [False, True])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name in ("BLOCK_ROWS", "MIN_BLOCK_ROWS", "ROWS_AT_ONCE", "ANCHORS_AT_ONCE"):
            monkeypatch.setattr(hard_negatives, name, 20)
    rows = made_up_vectors(150)
    found = usable(rows)
    expected = set()
    for anchor, (vector, label) in found.items():
        if anchor % 4:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i) for i, (other, _) in found.items() if i != anchor)
        for top, positive in [(-s, i) for s, i in scores if found[i][1] == label][:5]:
            fits = [(i, -s) for s, i in scores if found[i][1] != label and 80 * top <= -100 * s <= 100 * top]
            expected |= {(anchor, positive, rank, i, top, s) for rank, (i, s) in enumerate(fits[:5], 1)}
    mined = hard_negatives.mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0, Workspace(spark, "test"))
    got = [tuple(row) for row in mined.collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 200


def test_hard_negatives_of_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True), Workspace(spark, "test")).count() == 0


def test_segment_bounds_keep_every_row_in_range():
    rng = np.random.default_rng(2)
    anchors, rows = rng.integers(-300, 300, (5, 11)), rng.integers(-300, 300, (400, 11))
    rows[:200] //= 100
    scores = anchors @ rows.T
    low, high = np.quantile(scores, 0.98, axis=1), scores.max(1)
    kept = hard_negatives.possible_rows(hard_negatives.segment_summaries(anchors), hard_negatives.segment_summaries(rows),
                                        low, high, np.arange(400))
    assert set(np.flatnonzero(((scores >= low[:, None]) & (scores <= high[:, None])).any(0))) <= set(kept)
    assert len(kept) < 250


def test_interval_eigenpairs_and_inertia():
    rng = np.random.default_rng(3)
    tall = rng.standard_normal((40, 30))
    for matrix in (tall.T @ tall, tall @ tall.T, np.diag([5.0, 5, 5, 2, 0]), np.ones((4, 4)), np.zeros((3, 3))):
        expected = np.linalg.eigvalsh(matrix)[::-1]
        values, vectors = interval_eigen.largest_pairs(matrix, 6)
        count = min(6, int((expected > 1e-9).sum()))
        assert np.allclose(values, expected[:count], rtol=1e-12) and len(values) == count
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-13)
        for shift in rng.uniform(-1, 20, 5):
            assert interval_eigen.count_above(matrix, shift) == (expected > shift).sum()


def test_whitening_equals_full_decomposition(spark):
    rows = made_up_vectors(200) + [(900, [1.0, 2.0], 1, None, None, None)]
    whitened, fitted = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test"))
    vectors = [(i, [math.floor(256 * c) for c in v]) for i, v, *_ in rows[:-1]
               if v and None not in v and all(map(math.isfinite, v))]
    distinct = np.unique([v for _, v in vectors], axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = sorted((i or -1, int(((n * np.array(v) - sums) ** 2).sum()),
                       np.abs((v - sums / n) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])).tolist()) for i, v in vectors)
    got = sorted((r.vec_id or -1, int(r.deviation), np.abs(r.whitened).tolist()) for r in whitened.collect())
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert np.allclose([g[2] for g in got], [e[2] for e in expected], atol=1e-9)
    assert fitted.n == n and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[:-5:-1] / values.sum())


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [0.5, 0.5], 1, None, None, None)] * 2):
        whitened, _ = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test"))
        assert [list(r.whitened) for r in whitened.collect()] == [[]] * len(rows)


def test_token_counts_equal_the_library(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    parts = ["the", "river", " ", "  ", "\n", "\t", "<s>", "</s>", "▁", "é", "漢字", "🙂", "​", "12.5", "x" * 90, "\r\n"]
    texts = [None, "", " ", "\n", " \n a", "▁▁", "word " * 50_000, *("".join(rng.choices(parts, k=30)) for _ in range(300))]
    monkeypatch.setattr(token_counts, "COUNTED_WORDS", 50)
    rows = [(i, text, 7) for i, text in enumerate(texts)] + [(None, "no id", 7), (3, "\n", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect())
    assert got == sorted((i or -1, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_cached_words_stay_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 10)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        lengths = token_counts.WordLengths(file.read(), {" the": 1})
    text = " ".join(["the", *map(str, range(100))])
    assert lengths.count(text) == len(lengths.library.encode(text)) and len(lengths) <= 12 and lengths[" the"] == 1

"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes in both directions and gives
every byte a probability for each language. A document's probabilities are the
means over all its bytes. It is trained here in NumPy, by backpropagation through
time, on a bounded sample of labelled windows; prediction runs in Arrow batches
over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.session import ship_package
from shelfrec.sources.tables import read_table

UNITS = 8
WINDOW = 48
GROUP = 2048
SLICE_BYTES = 1 << 20
UNKNOWN = "und"

# Bounds of the training sample: texts for each language, and characters of each text.
MAX_TEXTS = 300
MAX_CHARS = 1000


@dataclass
class Layer:
    """A gated recurrent layer: per-byte inputs to update gate, reset gate and candidate.

    Arrays hold units by windows, so all work on a unit is on adjacent memory.
    """

    table: np.ndarray  # 3 units x 256
    recurrent: np.ndarray  # 3 units x units
    output: np.ndarray  # languages x units

    def step(self, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs, carried = np.take(self.table, codes, axis=1), self.recurrent @ state
        gates = inputs[: 2 * UNITS]
        gates += carried[: 2 * UNITS]
        # the logistic function, by way of the faster tanh
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:UNITS], gates[UNITS:]
        candidate = reset * carried[2 * UNITS :]
        candidate += inputs[2 * UNITS :]
        np.tanh(candidate, out=candidate)
        new = state - candidate
        new *= update
        new += candidate
        return new, update, reset, candidate, carried[2 * UNITS :]

    def gradients(self, windows: np.ndarray, trace: list[tuple], errors: list[np.ndarray]) -> list[np.ndarray]:
        """Backpropagate output errors, in reading order, through time."""
        recurrent, output = np.zeros_like(self.recurrent), np.zeros_like(self.output)
        inputs = np.empty((3 * UNITS, *windows.shape), dtype=np.float32)
        back = np.zeros((UNITS, windows.shape[1]), dtype=np.float32)
        for t in range(len(trace) - 1, -1, -1):
            before, (state, update, reset, candidate, carried) = trace[t]
            output += errors[t] @ state.T
            back = back + self.output.T @ errors[t]
            to_candidate = back * (1 - update) * (1 - candidate**2)
            inputs[:UNITS, t] = back * (before - candidate) * update * (1 - update)
            inputs[UNITS : 2 * UNITS, t] = to_candidate * carried * reset * (1 - reset)
            inputs[2 * UNITS :, t] = to_candidate
            through = inputs[:, t].copy()
            through[2 * UNITS :] *= reset
            recurrent += through @ before.T
            back = back * update + self.recurrent.T @ through
        codes = windows.ravel()
        table = np.stack([np.bincount(codes, unit.ravel(), minlength=256) for unit in inputs])
        return [table.astype(np.float32), recurrent, output]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Layer
    backward: Layer
    bias: np.ndarray

    def _read(self, layer: Layer, windows: np.ndarray) -> list[tuple]:
        state, trace = np.zeros((UNITS, windows.shape[1]), dtype=np.float32), []
        for codes in windows:
            result = layer.step(codes, state)
            trace.append((state, result))
            state = result[0]
        return trace

    def _softmax(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        scores = self.forward.output @ ahead
        scores += self.backward.output @ behind
        scores += self.bias
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def window_sums(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sums of the byte probabilities over the first ``length`` bytes of each window."""
        sums = np.zeros((len(self.languages), len(windows)), dtype=np.float32)
        for begin in range(0, len(windows), GROUP):
            part = np.ascontiguousarray(windows[begin : begin + GROUP].T).astype(np.intp)
            inside, total = lengths[begin : begin + GROUP], sums[:, begin : begin + GROUP]
            states, state = [], np.zeros((UNITS, part.shape[1]), dtype=np.float32)
            for codes in part:
                state = self.forward.step(codes, state)[0]
                states.append(state)
            state = np.zeros_like(state)
            for t in range(WINDOW - 1, -1, -1):
                state = self.backward.step(part[t], state)[0]
                total += self._softmax(states[t], state) * (t < inside)
        return sums

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean byte probabilities of each text; zeros for an empty one."""
        sizes = np.array([len(text) for text in texts], dtype=np.int64)
        counts = -(-sizes // WINDOW)
        first = np.cumsum(counts) - counts
        windows = np.full(int(counts.sum()) * WINDOW, ord(" "), dtype=np.uint8)
        for text, at in zip(texts, (first * WINDOW).tolist(), strict=True):
            windows[at : at + len(text)] = np.frombuffer(text, dtype=np.uint8)
        owner = np.repeat(np.arange(len(texts)), counts)
        lengths = np.minimum(WINDOW, sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW)
        sums = self.window_sums(windows.reshape(-1, WINDOW), lengths)
        totals = np.stack([np.bincount(owner, column, minlength=len(texts)) for column in sums], axis=1)
        return totals / np.maximum(sizes, 1)[:, None]


def train(texts: list[tuple[bytes, str]], steps: int = 240, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Fit the network to labelled texts with Adam on random windows of them.

    Languages are drawn evenly, however many texts each has.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in texts})
    by_language = [[text.ljust(WINDOW) for text, own in texts if own == language] for language in languages]

    def new(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    model = LanguageModel(languages, *[Layer(new(3 * UNITS, 256), new(3 * UNITS, UNITS), new(len(languages), UNITS))
                                       for _ in range(2)], np.zeros((len(languages), 1), dtype=np.float32))
    weights = [w for layer in (model.forward, model.backward) for w in (layer.table, layer.recurrent, layer.output)]
    weights.append(model.bias)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        labels = rng.integers(len(languages), size=batch)
        windows = np.empty((WINDOW, batch), dtype=np.intp)
        for row, label in enumerate(labels):
            text = by_language[label][rng.integers(len(by_language[label]))]
            at = rng.integers(len(text) - WINDOW + 1)
            windows[:, row] = np.frombuffer(text, dtype=np.uint8, count=WINDOW, offset=at)
        ahead = model._read(model.forward, windows)
        behind = model._read(model.backward, windows[::-1])
        errors = []
        for t in range(WINDOW):
            error = model._softmax(ahead[t][1][0], behind[WINDOW - 1 - t][1][0])
            error[labels, np.arange(batch)] -= 1
            errors.append(error / (batch * WINDOW))
        slopes = model.forward.gradients(windows, ahead, errors)
        slopes += model.backward.gradients(windows[::-1], behind, errors[::-1])
        slopes.append(np.sum(errors, axis=(0, 2))[:, None])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed quarter by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def labelled_sample(docs: DataFrame) -> list[tuple[bytes, str]]:
    """At most ``MAX_TEXTS`` training passages of ``MAX_CHARS`` characters per language.

    Texts and the places of their passages are picked by hashes of the id, so a
    rerun trains on the same sample.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                       & ~F.coalesce(held_out(), F.lit(True)))
    pick = F.xxhash64(F.lit("sample"), "doc_id")
    counts = known.groupBy("lang").count().collect()
    # twice the share that is needed, so the bound is nearly always reached
    chosen = [(F.col("lang") == row["lang"]) & (F.pmod(pick, F.lit(row["count"])) < 2 * MAX_TEXTS) for row in counts]
    if not chosen:
        return []
    wanted = chosen[0]
    for other in chosen[1:]:
        wanted = wanted | other
    start = F.pmod(F.xxhash64(F.lit("start"), "doc_id"), F.greatest(F.length("text") - MAX_CHARS, F.lit(0)) + 1) + 1
    passage = F.substring("text", start.cast("int"), F.lit(MAX_CHARS))
    rows = known.where(wanted).select("lang", passage.alias("text"), pick.alias("pick")).orderBy("pick")
    sample: dict[str, list[tuple[bytes, str]]] = {row["lang"]: [] for row in counts}
    for row in rows.limit(2 * MAX_TEXTS * len(counts)).collect():
        if len(sample[row["lang"]]) < MAX_TEXTS:
            sample[row["lang"]].append((row["text"].encode(), row["lang"]))
    return [text for texts in sample.values() for text in texts]


def _predictions(model: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network: LanguageModel = model.value
        names = np.array(network.languages, dtype=object)
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            begin, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= SLICE_BYTES or end == len(texts):
                    shares = network.predict(texts[begin:end])
                    yield pa.record_batch(
                        [batch["doc_id"].slice(begin, end - begin), batch["letters"].slice(begin, end - begin),
                         pa.array(names[shares.argmax(axis=1)], pa.string()), pa.array(shares.max(axis=1))],
                        ["doc_id", "letters", "lang_pred", "score"],
                    )
                    begin, size = end, 0

    return predicted


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on the labelled part of ``docs`` (doc_id, text, lang), then predict every row.

    Returns doc_id, held_out, lang_pred and score, the mean probability of the
    predicted language. Texts that are null or have no letter are ``und`` with a
    score of 0, and so is everything if no document is labelled. Only the text is
    an input of a prediction. Rows without a doc_id are never trained on.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang")
    sample = labelled_sample(docs)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if sample:
        rows = docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
            _predictions(spark.sparkContext.broadcast(train(sample))),
            "doc_id long, letters boolean, lang_pred string, score double",
        )
    else:
        rows = docs.select("doc_id", F.lit(False).alias("letters"), F.lit("").alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    return rows.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.least(F.col("score"), F.lit(1.0))).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, sf_dir, "documents"))

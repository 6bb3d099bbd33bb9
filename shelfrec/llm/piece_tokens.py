"""Encoding and decoding with SentencePiece vocabularies of the merge type.

A text becomes symbols of one character each, with a mark for every space. An
agenda holds the adjacent pairs that form a piece of the vocabulary, best score
first and leftmost among equals; merging a pair puts its new neighbours on the
agenda. Symbols outside the vocabulary fall back to their bytes.

No piece holds the space mark behind another character, so merges never cross the
start of a word and each distinct word is encoded once. Every new word is checked
against the sentencepiece library; a difference is an error.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfrec.llm.word_cache import WordCache
from shelfrec.session import ship_package
from shelfrec.sources.tables import read_table

SPACE = "▁"
SLICE_BYTES = 1 << 21


class PieceVocabulary:
    """Pieces, scores and byte ids of a model file, with the merge agenda."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(self.library.vocab_size())
               if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in ids}
        self.ranks = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach across the start of a word")
        # line ends are in no piece, so words end there too
        stop = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+" + ("|\n" if stop else ""))
        self.cache = WordCache(self.encode_words)

    def merge(self, word: str) -> list[int]:
        """The ids of one word, in which spaces are marks."""
        ranks = self.ranks
        symbols: list[str] = list(word)
        count = len(symbols)
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        agenda = [(ranks[pair], i, pair) for i in range(count - 1) if (pair := word[i : i + 2]) in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            # outdated if either side has been merged since
            if not symbols[left] or right >= count or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = beyond = after[right]
            if beyond < count:
                before[beyond] = left
                joined = pair + symbols[beyond]
                if joined in ranks:
                    heapq.heappush(agenda, (ranks[joined], left, joined))
            if (previous := before[left]) >= 0:
                joined = symbols[previous] + pair
                if joined in ranks:
                    heapq.heappush(agenda, (ranks[joined], previous, joined))
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            elif symbol:
                ids.extend(self.bytes[byte] for byte in symbol.encode())
        return ids

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Ids of each word as 32-bit integers, checked against the library.

        The library puts a mark before every text; a line end in front keeps that
        mark and its own id apart from the word.
        """
        lead = len(self.library.encode("\n"))
        expected = self.library.encode(["\n" + word.replace(SPACE, " ") for word in words], num_threads=1)
        for word, ids in zip(words, expected, strict=True):
            merged = self.merge(word)
            if merged != ids[lead:]:
                raise ValueError(f"merging gives other ids than the library for {word[:100]!r}")
            yield np.array(merged, dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; an empty text has none."""
        marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in texts]
        return [np.frombuffer(ids, dtype=np.int32) for ids in self.cache.join([self.words.findall(t) for t in marked])]


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about 2 MB of text, or a single longer text."""
    sizes = np.cumsum(batch[column].cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pandas().str.len())
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
    for begin, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(begin, end - begin)


def _round_trip(model: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = vocabulary.encode(part["text"].fill_null("").to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = np.concatenate(ids) if ids else np.empty(0, np.int32)
                decoded = vocabulary.library.decode([i.tolist() for i in ids], num_threads=1)
                yield pa.record_batch(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                     pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return encoded


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and decode the ids again: doc_id, ids, decoded.

    There are no begin or end ids. A null text counts as empty and has no ids.
    Every row is encoded on its own, so null or repeated doc_ids don't matter.
    """
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_round_trip(model), "doc_id long, ids array<int>, decoded string")


def encoded_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of ids per document with digests of the ids and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(docs, os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of the whole documents table, as counts and digests."""
    return encoded_digests(read_table(spark, sf_dir, "documents"))

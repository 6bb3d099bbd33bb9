"""Token counts with SentencePiece vocabularies, from the counts of words.

No piece reaches across the start of a word or line, so a text has as many tokens as its
words have together. Most words of a corpus are repeats of a few frequent ones: each task
names its own, and the top of their sums, with the number of tokens of each, goes to
every worker as a compact table. A word that isn't in it is encoded by the worker that
meets it, which keeps the number in a bounded cache. Words are never shuffled, apart from
the few that each task names.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfrec.llm.piece_tokens import SPACE, slices
from shelfrec.session import ship_package
from shelfrec.sources.tables import read_table

FREQUENT_WORDS = 32_768
# a task names words that are at least one in so many of its words
NAMED_SHARE = 8_192
COUNTED_WORDS = 1 << 18
CACHED_WORDS = 1 << 20
# longer ones are neither named nor cached, which bounds the memory
CACHED_LENGTH = 64
WORD = re.compile(f"[ {SPACE}]+[^ {SPACE}\n]*|\n[^ {SPACE}\n]*")


def words_of(text: str) -> list[str]:
    """The words with the spaces or the line end in front; every text gets a space in front."""
    return WORD.findall(f" {text}") if text else []


class WordLengths(dict[str, int]):
    """Number of tokens by word: frequent words for good, others as they are met."""

    def __init__(self, model: bytes, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self.frequent = frequent
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.vocab_size()))
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach across the start of a word or line")
        self.lead = len(self.library.encode("\n"))

    def __missing__(self, word: str) -> int:
        # the line end keeps the space that the library puts first apart from the word
        length = len(self.library.encode(f"\n{word}")) - self.lead
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, words_of(text)))


def _named_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    total = 0
    for batch in batches:
        for part in slices(batch, "text"):
            for text in part["text"].to_pylist():
                words = words_of(text)
                total += len(words)
                counts.update(words)
            if len(counts) > COUNTED_WORDS:
                counts = Counter(dict(counts.most_common(COUNTED_WORDS // 2)))
    named = [(w, n) for w, n in counts.items() if n * NAMED_SHARE >= total and len(w) <= CACHED_LENGTH]
    yield pa.record_batch([pa.array([w for w, _ in named], pa.string()), pa.array([n for _, n in named], pa.int64())],
                          ["word", "times"])


def frequent_words(texts: DataFrame) -> list[str]:
    """Up to FREQUENT_WORDS words of the column ``text``, by the sums of what the tasks name."""
    named = texts.select("text").mapInArrow(_named_words, "word string, times long")
    top = named.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS)
    return [row.word for row in top.collect()]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of ``docs`` (doc_id, text), without begin or end tokens.

    A null text counts as empty and has no tokens. Strings that look like special tokens
    are ordinary text. Every row is counted on its own, so null or repeated doc_ids don't
    matter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    with open(model_path, "rb") as file:
        model = file.read()
    lengths = WordLengths(model, {})
    shared = spark.sparkContext.broadcast((model, {word: lengths[word] for word in frequent_words(docs)}))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = pa.array(map(lengths.count, part["text"].to_pylist()), pa.int64())
                yield pa.record_batch([part["doc_id"], part["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None,
                          token_limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than the limit."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, sf_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)

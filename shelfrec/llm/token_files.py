"""Token ids in compressed binary files with shuffled byte planes.

A file holds whole documents. Their ids are cut into blocks of fixed size; each
block is transposed into four planes, one for each byte of its 32-bit ids, since
high bytes repeat and compress far better on their own. Every plane is compressed
with zstandard. An index at the end gives each block's place, so a reader can
fetch any range of ids without the rest.

Layout, all numbers little-endian: the planes of all blocks; the compressed
document table (id and number of ids, 64 bits each); for each block its start,
number of ids and four plane sizes; then start of the document table, its size,
number of blocks, partition and number of the file, and the magic bytes.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrec.llm.binary_files import read_files, write_files
from shelfrec.llm.common import Workspace
from shelfrec.llm.word_cache import WordCache
from shelfrec.session import ship_package
from shelfrec.sources.tables import read_table

BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 22
SLICE_ROWS = 500
END_ID = 2
MAGIC = b"idplane1"
FOOTER = np.dtype([("table", "<i8"), ("size", "<i8"), ("blocks", "<i8"), ("partition", "<i8"), ("number", "<i8")])
BLOCK = np.dtype([("start", "<i8"), ("ids", "<i8"), ("planes", "<i8", 4)])

# rules of tokenizers that ignore case and keep letters apart from all other characters
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
]}
LETTERS_APART = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]}
PUNCTUATION = ".,;:!?*&$#%"


def pack(ids: np.ndarray, doc_ids: list[int], counts: list[int], partition: int = 0, number: int = 0) -> bytes:
    """One file of the ids of whole documents."""
    compress = zstandard.ZstdCompressor(level=3).compress
    parts, blocks, place = [], [], 0
    for begin in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[begin : begin + BLOCK_IDS], dtype="<u4")
        planes = [compress(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T]
        blocks.append((place, len(block), [len(plane) for plane in planes]))
        parts += planes
        place += sum(map(len, planes))
    table = compress(np.array([doc_ids, counts], dtype="<i8").tobytes())
    footer = np.array([(place, len(table), len(blocks), partition, number)], dtype=FOOTER)
    return b"".join([*parts, table, np.array(blocks, dtype=BLOCK).tobytes(), footer.tobytes(), MAGIC])


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, int]:
    """Ids, document ids, their counts, partition and number of a file."""
    content = content.rstrip(b"\n")
    if not content.endswith(MAGIC):
        raise ValueError("this is not a complete file of token ids")
    expand = zstandard.ZstdDecompressor().decompress
    end = len(content) - len(MAGIC) - FOOTER.itemsize
    footer = np.frombuffer(content, FOOTER, 1, end)[0]
    blocks = np.frombuffer(content, BLOCK, footer["blocks"], end - footer["blocks"] * BLOCK.itemsize)
    ids = [np.empty(0, dtype="<u4")]
    for block in blocks:
        places = block["start"] + np.cumsum([0, *block["planes"]])
        planes = [np.frombuffer(expand(content[a:b]), np.uint8) for a, b in zip(places, places[1:], strict=False)]
        ids.append(np.stack(planes, axis=1).view("<u4").ravel())
    table = np.frombuffer(expand(content[footer["table"] : footer["table"] + footer["size"]]), "<i8").reshape(2, -1)
    return np.concatenate(ids), table[0], table[1], int(footer["partition"]), int(footer["number"])


def _encode(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    return [array("I", found.ids).tobytes() for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _stem(word: str) -> str:
    """``word`` without the punctuation after its last letter, if that is an ASCII letter."""
    stem = word.rstrip(PUNCTUATION)
    return stem if stem[-1:].isascii() and stem[-1:].isalpha() else word


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    library = Tokenizer.from_str(definition)
    rules = json.loads(definition)
    if (rules["normalizer"], rules["pre_tokenizer"]) != (LOWER_CASE, LETTERS_APART):
        return WordCache(partial(_encode, library))
    bare = Tokenizer(library.model)

    def encode(words: list[str]) -> list[bytes]:
        """Encode stems and the punctuation after them once each, as no token holds both."""
        stems = [_stem(word) for word in words]
        tails = [word[len(stem):] for word, stem in zip(words, stems, strict=True)]
        stems = [stem.lower() if stem.isascii() and stem.isalpha() else stem for stem in stems]
        codes = {part: cache.known.get(part) for part in {*stems, *tails}}
        new = [part for part, code in codes.items() if code is None]
        # the rules leave lower-case ASCII letters as they are
        plain = [part for part in new if part.isascii() and part.isalpha()]
        others = [part for part in new if not (part.isascii() and part.isalpha())]
        codes.update(zip(plain, _encode(bare, plain), strict=True))
        codes.update(zip(others, _encode(library, others), strict=True))
        return [codes[stem] + codes[tail] for stem, tail in zip(stems, tails, strict=True)]

    cache = WordCache(encode)
    return cache


def encode_texts(definition: str, texts: pa.Array) -> list[bytes]:
    """Ids of each text as 32-bit integers.

    For tokenizers that drop white space: no token crosses a blank or line end, so
    texts are encoded word by word, and each distinct word is looked up once.
    """
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    distinct = words.flatten().dictionary_encode()
    codes = pa.array(_tokenizer(definition).codes(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
    found = codes.take(distinct.indices)
    _, offsets, data = found.buffers()
    ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
    ids = memoryview(data or b"")
    return [bytes(ids[begin:end]) for begin, end in zip(ends, ends[1:])]


def _files(definition: object, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        partition, number = TaskContext.get().partitionId(), 0
        ids, doc_ids, size = [], [], 0

        def file() -> pa.RecordBatch:
            counts = [len(i) // 4 for i in ids]
            content = pack(np.frombuffer(b"".join(ids), "<u4"), doc_ids, counts, partition, number)
            return pa.record_batch([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                encoded = encode_texts(definition.value, part["text"].fill_null(""))
                for doc_id, own in zip(part["doc_id"].to_pylist(), encoded, strict=True):
                    ids.append(own + end)
                    doc_ids.append(doc_id)
                    size += len(own) // 4 + 1
                    if size >= FILE_IDS:
                        yield file()
                        number += 1
                        ids, doc_ids, size = [], [], 0
        if ids:
            yield file()

    return packed


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids below ``path`` in order of doc_id.

    Every document ends with ``end_id``. Null texts count as empty. Rows without a
    doc_id have no place in the order and are left out; rows that repeat one follow
    each other.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = docs.where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_files(ordered.mapInArrow(_files(definition, end_id), "content binary"), path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            ids, doc_ids, counts, partition, number = unpack(content.as_py())
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
            yield pa.record_batch(
                [pa.array(np.full(len(ends), partition)), pa.array(np.full(len(ends), number)), pa.array(doc_ids),
                 pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                ["partition", "number", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files below ``path``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it in all files. Offsets are
    summed over the files of each partition, then over partitions.
    """
    ship_package(spark)
    schema = "partition long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"
    documents = read_files(spark, path).select("content").mapInArrow(_documents, schema)
    files = documents.groupBy("partition", "number").agg(F.sum("n_tokens").alias("ids"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_partition = files.withColumn(
        "file_start", F.coalesce(F.sum("ids").over(before.partitionBy("partition").orderBy("number")), F.lit(0))
    )
    partitions = files.groupBy("partition").agg(F.sum("ids").alias("ids"))
    # one row for each partition of the writer
    starts = partitions.select(
        "partition", F.coalesce(F.sum("ids").over(before.orderBy("partition")), F.lit(0)).alias("partition_start")
    )
    return documents.join(in_partition.drop("ids").join(starts, "partition"), ["partition", "number"]).select(
        "doc_id", F.expr("partition_start + file_start + start").alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of the whole documents table and read them back."""
    path = f"{Workspace(spark, 'token-files').path}/files"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer, path)
    return read_token_documents(spark, path)

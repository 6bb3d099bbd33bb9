"""Finding benchmark items inside documents of any length.

Similarity of whole sets says nothing when a 30-word test item sits in a 20,000
word document, so the search asks how much of the *item* a document contains.
Items are partitioned by the size of their shingle set. Each partition keeps a
MinHash sketch of its items, the smallest hashes of each set, and the partition's
size decides how many: so many that a document holding the required share of an
item must hold at least one of them. The search therefore misses nothing, and
one sketch size doesn't have to serve both short and long items.

A fixed-size bitmap of all sketch hashes goes to every task, so only documents
with a sketch hash leave the scan. Candidates are then verified by the exact
share of the item's shingles that the document contains.

Items of fewer words than a shingle are looked up by document shingles of their
own width, made in the same scan and only for widths that some item has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.llm.common import Workspace, fresh_name
from shelfrec.llm.shingles import mix, shingle_sets, word_hashes
from shelfrec.session import ship_package
from shelfrec.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BITMAP_BITS = 1 << 24
SLICE_ROWS = 1000


def sketch_size(set_size: int) -> int:
    """Hashes to keep of a set: one more than a matching document may lack.

    Sizes count as the largest of their partition, the next power of two less
    one, so all items of a partition have sketches of one size.
    """
    largest = (1 << set_size.bit_length()) - 1
    return largest - -(-MIN_PERCENT * largest // 100) + 1


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item and shingle: item_id, shingle, size, width, in_sketch."""
    for batch in batches:
        widths = np.minimum(np.diff(word_hashes(batch["text"])[1]), SHINGLE_WORDS)
        sets = shingle_sets(batch["text"], SHINGLE_WORDS)
        for item, width, shingles in zip(batch["item_id"], widths, sets, strict=True):
            size = len(shingles)
            smallest = np.zeros(size, dtype=bool)
            smallest[np.argsort(mix(shingles))[: sketch_size(size)]] = True
            yield pa.record_batch(
                [pa.array([item.as_py()] * size, pa.int64()), pa.array(shingles.view(np.int64)),
                 pa.array(np.full(size, size)), pa.array(np.full(size, width)), pa.array(smallest)],
                ["item_id", "shingle", "size", "width", "in_sketch"],
            )


def _document_batches(
    bitmap: object, widths: list[int]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc_id, content, shingle) of shingles of these widths whose bit is in the broadcast bitmap."""

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(bitmap.value, dtype=np.uint8)).view(bool)
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                for width in widths:
                    found = [s[bits[s % np.uint64(BITMAP_BITS)]] for s in shingle_sets(part["text"], width)]
                    rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]), pa.int64())
                    if len(rows):
                        yield pa.record_batch(
                            [part["doc_id"].take(rows), part["content"].take(rows),
                             pa.array(np.concatenate(found).view(np.int64))],
                            ["doc_id", "content", "shingle"],
                        )

    return matching


def _bitmap(spark: SparkSession, shingles: DataFrame) -> object:
    """A broadcast bitmap of 2 MB, whatever the number of shingles.

    Spark sets the bits of each byte; only filled bytes reach the driver, and there
    are at most as many as the bitmap has.
    """
    position = F.pmod("shingle", F.lit(BITMAP_BITS)).cast("int")
    filled = shingles.select(position.alias("bit")).distinct().groupBy((F.col("bit") / 8).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftright(128, bit % 8)")).alias("value")
    )
    table = filled.toPandas()
    bits = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    bits[table["at"].to_numpy()] = table["value"].to_numpy()
    return spark.sparkContext.broadcast(bits.tobytes())


def find_items(docs: DataFrame, items: DataFrame, work: Workspace) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that contain items of ``items`` (item_id, text).

    A document contains an item if it has 75 percent or more of the item's
    distinct 5-word shingles; shorter items are one shingle of all their words.
    Case doesn't matter.
    Returns doc_id, content (a hash of the text, which tells rows of a repeated or
    null doc_id apart), item_id, n_shared and n_shingles. Null texts and items without words match
    nothing; items with a null id are left out; repeated items count once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col("item_id").cast("long").alias("item_id"),
                         F.lower(F.col("text").cast("string")).alias("text"))
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    wanted = work.keep(items.mapInArrow(
        _item_batches, "item_id long, shingle long, size long, width long, in_sketch boolean"
    ).distinct(), "item-shingles")
    sketches = wanted.where("in_sketch")
    widths = [row.width for row in wanted.select("width").distinct().collect()]

    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("content"),
                       F.lower(text).alias("text"))
    rows = "doc_id long, content long, shingle long"
    hits = docs.mapInArrow(_document_batches(_bitmap(spark, sketches), widths), rows)
    candidates = work.keep(
        hits.join(sketches, "shingle").select("doc_id", "content", "item_id").distinct(), "candidates"
    )

    key = candidates.select(F.col("doc_id").alias("candidate"), F.col("content").alias("its_content")).distinct()
    same = docs["doc_id"].eqNullSafe(key["candidate"]) & (docs["content"] == key["its_content"])
    shingles = docs.join(key, same, "left_semi").mapInArrow(_document_batches(_bitmap(spark, wanted), widths), rows)
    shared = shingles.distinct().join(wanted, "shingle").groupBy("doc_id", "content", "item_id", "size").agg(
        F.count("*").alias("n_shared")
    )
    pair = candidates.toDF("candidate", "its_content", "its_item")
    same = (shared["doc_id"].eqNullSafe(pair["candidate"]) & (shared["content"] == pair["its_content"])
            & (shared["item_id"] == pair["its_item"]))
    return shared.join(pair, same, "left_semi").where(f"100 * n_shared >= {MIN_PERCENT} * size").select(
        "doc_id", "content", "item_id", "n_shared", F.col("size").alias("n_shingles")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, work: Workspace) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    found = work.keep(find_items(docs, items, work).select("doc_id", "content").distinct(), "contaminated")
    own, content = fresh_name(docs, "found_id"), fresh_name(docs, "found_content")
    found = found.toDF(own, content)
    same = docs["doc_id"].cast("long").eqNullSafe(found[own]) & (
        F.xxhash64(docs["text"].cast("string")) == found[content])
    return docs.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table, one row for each pair."""
    found = find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                       Workspace(spark, "decontamination"))
    return found.drop("content").distinct()

"""Groups of near-duplicate documents by sketches, banding and exact checks.

Every document's set of 5-word shingles gets a fast similarity sketch: rounds
of hashing throw all shingles into bins, an earlier round always wins a bin,
and rounds go on until every bin is filled (the last rounds each fill one given
bin, so none stays empty). Two sketches agree in a coordinate with a probability
equal to the sets' Jaccard similarity, with concentration as for independent
minima, while a long text needs about one round instead of one per coordinate.

Bands of coordinates propose candidates, and every link is confirmed on the full
sets. With 32 bands of 4 coordinates a pair at similarity 0.75 shares no band
with a probability of about 5 in a million, and more similar pairs still less.

Groups are not compared pair by pair: exact copies collapse to one document
first, documents that provably have no partner leave, the rest are compared with
the document their buckets agree on most, and only buckets that then still hold
several components compare documents across these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.llm.common import Workspace, fresh_name
from shelfrec.llm.components import connected_components
from shelfrec.llm.shingles import mix, shingle_sets
from shelfrec.session import ship_package
from shelfrec.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
BINS = BANDS * BAND_ROWS
SLICE_ROWS = 1000
BITMAP_BITS = 2048
EMPTY = np.uint64(2**64 - 1)
_ROUND_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def similarity_sketch(shingles: np.ndarray) -> np.ndarray:
    """The filled bins of a non-empty set of shingle hashes.

    A bin holds the round that filled it in its top byte and the smallest hash
    of that round below, so a minimum over both keeps the earliest round.
    Several rounds of a small set are hashed at once.
    """
    bins = np.full(BINS, EMPTY, dtype=np.uint64)
    first = 0
    while first < 2 * BINS and (bins == EMPTY).any():
        end = BINS if first < BINS else 2 * BINS
        rounds = np.arange(first, min(end, first + 1 + 1024 // len(shingles)), dtype=np.uint64)[:, None]
        hashes = mix(shingles[None, :] ^ _ROUND_SEEDS[rounds])
        target = hashes % np.uint64(BINS) if first < BINS else np.broadcast_to(rounds - np.uint64(BINS), hashes.shape)
        values = (rounds << np.uint64(56)) | (hashes >> np.uint64(8))
        np.minimum.at(bins, target.ravel().astype(np.intp), values.ravel())
        first += len(rounds)
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band of a sketch; keys of different bands differ."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bins.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + column)
    return keys.view(np.int64)


def _set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(begin, SLICE_ROWS)
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(part["text"], SHINGLE_WORDS):
                sizes.append(len(shingles))
                digests.append(_set_digest(shingles))
                bands.append(band_keys(similarity_sketch(shingles)) if len(shingles) else [])
            yield pa.record_batch(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )


def set_bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with the bit of every shingle set, as signed 64-bit words."""
    bits = np.zeros(BITMAP_BITS, dtype=bool)
    bits[(shingles % np.uint64(BITMAP_BITS)).astype(np.intp)] = True
    return np.packbits(bits).view(np.int64)


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full sets of the texts whose set is the one that was sketched."""
    for batch in batches:
        for begin in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(begin, SLICE_ROWS)
            sets = list(shingle_sets(part["text"], SHINGLE_WORDS))
            wanted = [_set_digest(s) == d for s, d in zip(sets, part["digest"].to_pylist(), strict=True)]
            sets = [s for s, keep in zip(sets, wanted, strict=True) if keep]
            yield pa.record_batch(
                [part["doc_id"].filter(pa.array(wanted, pa.bool_())),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([set_bitmap(s) for s in sets], pa.list_(pa.int64()))],
                ["id", "shingles", "bitmap"],
            )


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set"))
    shared = F.size(F.array_intersect("left_set", "right_set"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("left_set") + F.size("right_set")).alias("total"))
        .where(f"100 * shared >= {MIN_PERCENT} * (total - shared)")
        .select("a", "b")
    )


def _shared_buckets(members: DataFrame) -> DataFrame:
    """Rows (bucket, id, n) of buckets with several documents, n of them."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(sizes, "bucket")


def _with_partners(sets: DataFrame) -> DataFrame:
    """Documents that may have a partner among ``sets``: (id, size, common, bitmap).

    ``common`` counts the shingles that another candidate also holds. No partner
    can share more, which bounds the best similarity that a document can reach.
    This drops the heavily edited members of a large family of copies, which
    otherwise all meet in its buckets.
    """
    own = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id"))
        .where("holders = 1").groupBy("id").agg(F.count("*").alias("own"))
    )
    return (
        sets.select("id", F.size("shingles").alias("size"), "bitmap").join(own, "id", "left")
        .select("id", "size", F.expr("size - coalesce(own, 0)").alias("common"), "bitmap")
        .where(f"100 * common >= {MIN_PERCENT} * size").dropDuplicates(["id"])
    )


def _leaders(buckets: DataFrame) -> DataFrame:
    """Of each bucket, the document that meets most others over all its buckets."""
    weights = buckets.groupBy("id").agg(F.sum("n").alias("weight"))
    return buckets.join(weights, "id").groupBy("bucket").agg(
        F.max(F.struct("weight", (-F.col("id")).alias("order"))).alias("leader")
    )


def _unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of buckets whose documents are in different components so far."""
    placed = buckets.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    span = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(span.where("low <> high").select("bucket"), "bucket")


def _across_components(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs of documents in one bucket but different components, each once.

    Only pairs that can reach the similarity are made. They can't share more than
    the shingles either has in common with anyone, nor a shingle whose bit the
    other's bitmap lacks. A pair that meets in several buckets is made in the
    first of them alone.
    """
    members = members.select("bucket", "id", "component").join(documents, "id")
    other = members.select([F.col(c).alias(c if c == "bucket" else f"{c}_b") for c in members.columns])
    lacking = "aggregate(zip_with({}, {}, (x, y) -> bit_count(x & ~y)), 0, (total, n) -> total + n)"
    enough = f"{100 + MIN_PERCENT} * least({{}}, {{}}) >= {MIN_PERCENT} * (size + size_b)"
    return members.join(other, "bucket").where(f"""
        id < id_b AND component <> component_b
        AND {enough.format("common", "common_b")}
        AND bucket = array_min(array_intersect(bands, bands_b))
        AND {enough.format("size - " + lacking.format("bitmap", "bitmap_b"),
                           "size_b - " + lacking.format("bitmap_b", "bitmap"))}
    """).select(F.col("id").alias("a"), F.col("id_b").alias("b"))


def near_duplicate_groups(docs: DataFrame, work: Workspace) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links of Jaccard similarity 0.75 or more.

    Returns one row per doc_id: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach, its own included) and kept (whether it is that
    one). A document without words has no links. A null text has no words.
    Repeated rows of a doc_id count as one document; if their texts differ, the
    one whose set has the smallest digest stands for it. Rows without a doc_id
    form one row with a null id, linked with nothing and kept.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = docs.mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )
    sketches = work.keep(sketches, "sketches")
    documents = sketches.groupBy("doc_id").agg(F.min_by("n_shingles", "digest").alias("n_shingles"),
                                               F.min("digest").alias("digest"))
    with_words = documents.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = work.keep(with_words.groupBy("digest").agg(F.min("doc_id").alias("id")), "copies")

    members = (
        sketches.join(copies, (sketches.doc_id == copies.id) & (sketches.digest == copies.digest), "left_semi")
        .select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id")).distinct()
    )
    buckets = work.keep(_shared_buckets(members), "buckets")
    wanted = copies.join(buckets.select("id").distinct(), "id").withColumnRenamed("id", "doc_id")
    sets = work.keep(docs.join(wanted, "doc_id").mapInArrow(
        _set_batches, "id long, shingles array<long>, bitmap array<long>"
    ), "sets")

    possible = work.keep(_with_partners(sets), "possible")
    buckets = _shared_buckets(buckets.select("bucket", "id").join(possible.select("id"), "id"))
    buckets = work.keep(buckets, "possible-buckets")

    # first compare everyone with the leader that most of their buckets agree on
    nearest = buckets.join(_leaders(buckets), "bucket").groupBy("id").agg(F.max("leader").alias("leader"))
    stars = nearest.select(F.col("id").alias("a"), (-F.col("leader.order")).alias("b")).where("a <> b")
    links = work.keep(_linked(stars, sets), "links")
    groups = connected_components(links, work, "first")

    # then across the components that a bucket still holds
    unsettled = work.keep(_unsettled(buckets, groups), "unsettled")
    bands = sketches.select(F.col("doc_id").alias("id"), "digest", "bands").join(copies, ["id", "digest"]).select(
        "id", "bands"
    )
    across = _across_components(unsettled, possible.join(bands.dropDuplicates(["id"]), "id"))
    links = links.unionByName(work.keep(_linked(work.keep(across, "across"), sets), "more-links"))
    groups = connected_components(links, work, "all")

    found = copies.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        documents.join(found, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _with_row_ids(docs: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Add the column ``name``, which tells different texts of one doc_id apart.

    It is the doc_id itself, except for all but one text of a doc_id that has several.
    """
    doc_id, content = F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string"))
    first, key = fresh_name(docs, "first_content"), fresh_name(docs, "repeated_id")
    repeated = work.keep(
        docs.select(doc_id.alias(key), content.alias("content")).groupBy(key)
        .agg(F.min("content").alias(first), F.max("content").alias("last")).where(f"`{first}` <> last").drop("last"),
        "repeated-ids",
    )
    other = content != F.col(first)
    return docs.join(repeated, doc_id == F.col(key), "left").withColumn(
        name, F.when(other, F.xxhash64(doc_id, content)).otherwise(doc_id)
    ).drop(first, key)


def keep_one_per_group(docs: DataFrame, work: Workspace) -> DataFrame:
    """The documents that stand for their group, one row for each, all columns kept.

    Different texts of one doc_id are documents of their own. Rows without a doc_id
    all stay, as nothing tells them apart.
    """
    row = fresh_name(docs, "row_id")
    named = _with_row_ids(docs.where(F.col("doc_id").isNotNull()), work, row)
    groups = work.keep(near_duplicate_groups(named.select(F.col(row).alias("doc_id"), "text"), work), "groups")
    kept = groups.where("kept").select(F.col("doc_id").alias(row))
    named = named.join(kept, row, "left_semi").dropDuplicates([row]).select(*[f"`{c}`" for c in docs.columns])
    return named.unionByName(docs.where(docs["doc_id"].isNull()))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), Workspace(spark, "near-duplicates"))

"""Cleaning and encoding a document corpus for training, stage by stage.

Every stage works on all documents that the one before kept, and its result is
written as Parquet before the next begins, so a lost executor repeats part of one
stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfrec.llm.common import Workspace
from shelfrec.llm.decontamination import drop_contaminated
from shelfrec.llm.near_duplicates import keep_one_per_group
from shelfrec.llm.piece_tokens import encode_pieces
from shelfrec.llm.quality_rules import keep_good_documents
from shelfrec.llm.secret_scan import redact_secrets
from shelfrec.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, Workspace(spark, "good-documents"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs, Workspace(spark, "distinct-documents"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), Workspace(spark, "uncontaminated"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced."""
    return redact_secrets(docs, Workspace(spark, "redacted"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document: doc_id, ids, and decoded, the text that they stand for."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scan", redacted_documents),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

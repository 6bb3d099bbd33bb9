"""The jobs over whole tables: their columns and digests against plain Python, and empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from itertools import combinations

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from shelfrec.llm import (
    chat_format, decontamination, language_id, main_text, near_duplicates, piece_tokens, quality_rules, secret_scan,
    token_counts, token_files, whitening,
)

TABLES = ("documents", "pages", "conversations", "benchmark", "embeddings")
JOBS = (
    chat_format.formatted_conversations, secret_scan.document_secrets, token_files.document_token_files,
    decontamination.contaminated_documents, language_id.document_languages, piece_tokens.document_pieces,
    main_text.page_texts, quality_rules.document_quality, near_duplicates.document_groups,
    token_counts.document_token_counts, whitening.whitened_components, corpus_pipeline.run,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf0001) -> dict[int, str]:
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in rows}


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__.rsplit('.', 1)[-1]}.{job.__name__}")
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_secret_digests(spark, sf001):
    rules = {"assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 8),
             "access": ("(AKIA[A-Z0-9]+)", 16), "hex": ("([0-9a-f]+)", 32)}
    found = secret_scan.document_secrets(spark, sf001)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = {row.doc_id: row for row in found.collect()}
    assert rows.keys() == texts.keys() and any(row.spans for row in rows.values())
    for doc_id, text in texts.items():
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (rule, least)) in enumerate(rules.items())
                       for m in re.finditer(rule, text) if len(m[1]) >= least)
        listed = ",".join(span for *_, span in spans)
        counts = tuple(sum(i == kind for _, i, _ in spans) for kind in range(3))
        assert tuple(rows[doc_id]) == (doc_id, *counts, sha256(listed), listed)


def test_piece_digests_and_counts(spark, sf0001, texts, pieces):
    digests = {row.doc_id: row for row in piece_tokens.document_pieces(spark, sf0001).collect()}
    counts = {row.doc_id: row for row in token_counts.document_token_counts(spark, sf0001).collect()}
    assert digests.keys() == counts.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = pieces.encode(text)
        assert tuple(digests[doc_id])[:4] == (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(pieces.decode(ids)))
        assert tuple(counts[doc_id])[:4] == (doc_id, len(text.encode()), len(ids), len(ids) > 4096)


def test_token_file_checksums(spark, sf0001, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {row.doc_id: row for row in token_files.document_token_files(spark, sf0001).collect()}
    assert rows.keys() == texts.keys()
    start = 0
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert tuple(rows[doc_id])[:4] == (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_groups_equal_brute_force(spark, sf0001, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    component = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(sorted(texts), 2):
        shared = len(sets[left] & sets[right])
        if shared and 100 * shared >= 75 * len(sets[left] | sets[right]):
            low, high = sorted((component[left], component[right]))
            component = {doc_id: low if c == high else c for doc_id, c in component.items()}
    rows = near_duplicates.document_groups(spark, sf0001).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, rows)) == [(i, len(sets[i]), component[i], component[i] == i) for i in sorted(texts)]
    assert any(component[i] != i for i in texts)


def test_pipeline_encodes_redacted_documents(spark, sf0001, texts, pieces):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    good = {row.doc_id for row in quality_rules.document_quality(spark, sf0001).where("kept").collect()}
    assert len(rows) == len({row.doc_id for row in rows}) and {row.doc_id for row in rows} <= good
    assert len(rows) > len(texts) / 4
    for row in rows:
        assert pieces.decode(list(row.ids)) == row.decoded
        assert not re.search("AKIA[A-Z0-9]{12,}|[0-9a-f]{32,}", row.decoded)

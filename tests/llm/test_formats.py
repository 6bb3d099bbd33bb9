"""Encoders, file formats, web pages and conversations, on rows made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import time
import zlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfrec.llm import chat_format, language_id, main_text, piece_tokens, token_files, web_archives, word_cache
from shelfrec.llm.binary_files import write_files
from shelfrec.llm.common import Workspace

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random mixtures of scripts, marks and white space."""
    rng = random.Random(1)
    alphabet = [*"ab the  \n\t\r\x1c éßÉ漢字🙂\x00<s>|'1▁ﬁ", "<|endoftext|>", "'re"]
    found: list[str | None] = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(400)]
    return [*found, None, "", " ", "word " * 20000, "x" * 5000]


def test_pieces_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    for row in piece_tokens.encode_pieces(docs, path).collect():
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected and row.decoded == library.decode(expected)
    with open(path, "rb") as file:
        vocabulary = piece_tokens.PieceVocabulary(file.read())
    # the agenda itself, without the check
    for text in texts:
        marked = "▁" + text.replace(" ", "▁") if text else ""
        ids = [i for word in vocabulary.words.findall(marked) for i in vocabulary.merge(word)]
        assert ids == library.encode(text or "")


def test_wrong_pieces_are_an_error():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = piece_tokens.PieceVocabulary(file.read())
    vocabulary.merge = lambda word: [0]
    with pytest.raises(ValueError):
        vocabulary.encode(["some words"])


def test_token_files_give_back_every_id(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    docs = spark.createDataFrame([(7 * i, t, None) for i, t in enumerate(texts)] + [(None, "left out", None)], SCHEMA)
    folder = f"{Workspace(spark, 'test').path}/files"
    token_files.write_token_files(docs.repartition(5), path, folder)
    rows = sorted(token_files.read_token_documents(spark, folder).collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_are_encoded_once_in_any_case_and_punctuation(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, asked, encode = Tokenizer.from_str(definition), [], token_files._encode
    monkeypatch.setattr(token_files, "_encode", lambda tokenizer, words: asked.extend(words) or encode(tokenizer, words))
    token_files._tokenizer.cache_clear()
    texts = ["Shelves shelves, SHELVES. shelves?! (shelves)", "", "don't, x', \u0130, a\u0130. caf\u00e9! e\u0301t\u00e9, a\u00bd, 12. end<|endoftext|>, END<|ENDOFTEXT|> <|EndOfText|>x, a\tb,\r\n*** it's. \u4e66,x"]
    found = token_files.encode_texts(definition, pa.array(["", *texts]).slice(1))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(word for word in asked if "shelves" in word.lower()) == ["(shelves)", "shelves"]


def test_full_word_cache_keeps_early_words(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 4)
    asked = []
    cache = word_cache.WordCache(lambda words: asked.extend(words) or [word.encode() for word in words])
    assert [cache.join([[word]]) for word in "abcdeab"] == [[word.encode()] for word in "abcdeab"]
    assert asked == list("abcde")


def test_packed_blocks_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 3 * token_files.BLOCK_IDS + 5, dtype=np.uint32)
    content = token_files.pack(ids, [4, 9], [5, len(ids) - 5], 3, 1)
    back, doc_ids, counts, partition, number = token_files.unpack(content + b"\n")
    assert (back == ids).all() and [*doc_ids, *counts, partition, number] == [4, 9, 5, len(ids) - 5, 3, 1]
    with pytest.raises(ValueError):
        token_files.unpack(content[:-3])


def test_network_gradients_equal_differences():
    rng = np.random.default_rng(0)
    layer = language_id.Layer(*[rng.normal(0, 0.5, shape) for shape in ((24, 256), (24, 8), (3, 8))])
    windows, weights = rng.integers(0, 256, (6, 4)), rng.normal(size=(6, 3, 4))

    def run() -> tuple[float, list]:
        state, trace, loss = np.zeros((8, 4)), [], 0.0
        for codes, weight in zip(windows, weights, strict=True):
            result = layer.step(codes, state)
            trace.append((state, result))
            state = result[0]
            loss += float((weight * (layer.output @ state)).sum())
        return loss, trace

    slopes = layer.gradients(windows, run()[1], list(weights))
    for values, slope in zip((layer.table, layer.recurrent, layer.output), slopes, strict=True):
        for place in [(0, windows[0, 0]), (9, windows[2, 1]), (20, windows[1, 3])]:
            place = (place[0] % values.shape[0], place[1] % values.shape[1])
            values[place] += 1e-4
            above = run()[0]
            values[place] -= 2e-4
            below = run()[0]
            values[place] += 1e-4
            assert slope[place] == pytest.approx((above - below) / 2e-4, rel=1e-2, abs=1e-4)


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 34!", "de"), (None, "text", "en")], SCHEMA)
    found = language_id.identify_languages(docs.union(odd))
    assert found.count() == docs.count() + 4
    assert {r.lang_pred for r in found.where("doc_id < 0").collect()} == {"und"}
    held = found.where("held_out").join(docs.where("lang IS NOT NULL AND length(text) > 50"), "doc_id")
    assert held.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
    unlabelled = docs.limit(3).selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    assert {r.lang_pred for r in language_id.identify_languages(unlabelled).collect()} == {"und"}


PAGE = """<html><head><title>No</title><script>if (a < b) "</p>"</script></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><p><a href="/x">More of the same in the list</a></p>
<h1>A &amp; B</h1><p>The mill of the valley is for the miller and it is old.<br>It stands.</p>
<p>Short one.<p>Unclosed&nbsp;end<div id="comments"><p>The reader of the page is in the mood to comment.</p></div>
</article>
<aside>Sidebar</aside><form><p>Your name</p></form><footer>&copy; Site</footer>"""


def test_main_text_is_the_article():
    assert main_text.main_text(PAGE) == (
        "A & B\n\nThe mill of the valley is for the miller and it is old. It stands.\n\nShort one.\n\nUnclosed end"
    )
    assert main_text.main_text("") == "" and main_text.main_text("just text") == "just text"
    assert main_text.inherit([False, None, None, True, None]) == [False, True, True, True, True]
    assert main_text.inherit([None, False, None, None, False, None]) == [True, False, False, False, False, True]


def test_articles_in_any_language_come_out_whole():
    link, links = "<p><a href=x>Zobacz</a></p>", "<ul><li><a href=x>one</a><li><a href=y>two</a></ul>"
    for line in ("Rzeka płynie przez starą dolinę obok młyna i lasu, a młynarz mieli zboże dla całej wsi od wielu już lat i nie narzeka.",
                 "川は古い谷を流れ、水車小屋と森のそばを通る。" * 6):
        body = f"<h1>Młyn</h1><p>{line}</p><p>Krótko.</p><p>{line}</p>"
        expected = f"Młyn\n\n{line}\n\nKrótko.\n\n{line}"
        assert main_text.main_text(links + body + links) == expected
        assert main_text.main_text(f"<article>{link}{body}</article>") == expected
    assert main_text.main_text(f"{links}<p>Młyn stoi.</p><p>Krótko.</p>{links}") == "Młyn stoi.\n\nKrótko."
    short = "<p>One.</p><p>Two.</p><p>Three.</p>"
    article = f"<article><p>The mill of the valley is for the miller and it is old.</p>{link}{short}</article>"
    assert main_text.main_text(article).endswith("old.\n\nOne.\n\nTwo.\n\nThree.")


def test_unfinished_markup_is_text_and_takes_no_longer():
    assert main_text.main_text("<p>a <!-- b --> c <!-- d <b e") == "a c <!-- d <b e"
    begun = time.process_time()
    for mark in ("<!-- ", "<a ", "<a href='", "</"):
        assert main_text.main_text(mark * 50_000) == (mark * 50_000).strip()
    assert time.process_time() - begun < 10


def test_marks_around_the_article_are_ignored():
    text = main_text.main_text(PAGE)
    for tag in ('div class="layout has-sidebar"', "form", 'div class="comments-open"', 'section id="social"'):
        wrapped = PAGE.replace("<header>", f"<{tag}><header>", 1) + f"</{tag.split()[0]}>"
        assert main_text.main_text(wrapped) == text, tag
    assert main_text.main_text(PAGE.replace("<article>", '<article class="post social">')) == text
    assert main_text.main_text(PAGE.replace("<html>", '<html class="cookie-consent">')) == text
    line = "<p>The mill of the valley is for the miller and it is old.</p>"
    plain = line[3:-4]
    sidebar = f'<div class="sidebar">{line}</div>'
    assert main_text.main_text(f'<div class="has-sidebar">{line * 3}{sidebar}</div>') == "\n\n".join([plain] * 3)
    comments = f'<div id="comments">{line * 9}</div>'
    assert main_text.main_text(f'<div class="has-sidebar">{line}</div>{comments}') == plain
    widgets = f'<div class="x-widget">{line}</div>' * 3
    assert main_text.main_text(widgets) == "\n\n".join([plain] * 3)


def test_unclosed_elements_end_where_html_ends_them():
    line = "The mill of the valley is for the miller and it is old."
    notice = '<p class="notice">Text'
    for page in (f"{notice}<p>{line}", f"{notice}<div>{line}</div>", f"<div>{notice}</div>{line}",
                 f'<ul><li class="share">Text<li>{line}</ul>', f'<ul><li class="share">Text</ul>{line}',
                 f'<table><tr><td class="ad">Text<td>{line}</table>'):
        assert main_text.main_text(page) == line, page


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", "<p>x")],
                                  "page_id long, url string, html string")
    rows = main_text.extract_main_text(pages).collect()
    assert len(rows) == 4 and {r.text for r in rows if r.page_id == 2} == {""}
    assert all(r.n_chars == len(r.text) for r in rows)


def arc_file(version: int, pages: list[tuple[str, bytes]]) -> bytes:
    extra = "" if version == 1 else " 200 - - 0 old.arc"
    body = f"{version} 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    parts = [f"filedesc://old.arc 0.0.0.0 19990101000000 text/plain{extra} {len(body)}\n".encode() + body]
    for url, block in pages:
        parts.append(f"{url} 192.0.2.7 19990203040506 text/html{extra} {len(block)}\n".encode() + block)
    return b"\n".join(parts) + b"\n"


def test_archives_become_warc(spark):
    payloads = [b"<p>caf\xc3\xa9</p>", b"", b"\r\n\r\nWARC/1.1\r\n\r\n", b"<p>caf\xc3\xa9</p>", b"\xff\x00raw"]
    pages = [(f"http://a.example/{i} x", b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n" + p) for i, p in enumerate(payloads)]
    files = [(arc_file(1, pages[:3]),), (arc_file(2, pages[3:] + [("dns:a.example", b"plain")]),)]
    work = Workspace(spark, "test").path
    write_files(spark.createDataFrame(files, "content binary"), f"{work}/arc")
    records = web_archives.read_arc(spark, f"{work}/arc")
    web_archives.write_warc(records, f"{work}/warc", order="url")
    rows = {r.target_uri: r for r in web_archives.read_warc(spark, f"{work}/warc").collect()}
    assert [rows[url].record_type for url, _ in pages] == ["response"] * 3 + ["revisit", "response"]
    assert rows["dns:a.example"].record_type == "resource"
    assert rows[pages[3][0]].refers_to == rows[pages[0][0]].record_id
    assert [rows[url].payload_bytes for url, _ in pages] == [len(p) for p in payloads]
    assert all(bytes(rows[pages[i][0]].payload) == payloads[i] for i in (0, 1, 2, 4))
    assert {r.date for r in rows.values()} == {"1999-02-03T04:05:06Z"}
    with pytest.raises(ValueError):
        list(web_archives.parse_arc(files[0][0][:-9]))


def test_archives_take_time_in_proportion_and_have_a_member_for_each_record(spark):
    records = [b"HTTP/1.0 200 OK\r\n\r\n" + os.urandom(20_000) for _ in range(1500)]
    content = b"".join(gzip.compress(part, 1) for part in [b"", *records])
    begun = time.process_time()
    assert web_archives.expanded(content) == b"".join(records)
    assert time.process_time() - begun < 5
    records[3] += b"x" * (1 << 24)
    work = Workspace(spark, "test").path
    write_files(spark.createDataFrame([(arc_file(1, [(f"http://a.example/{i}", r) for i, r in enumerate(records[:20])]),)],
                                      "content binary"), f"{work}/arc")
    web_archives.write_warc(web_archives.read_arc(spark, f"{work}/arc"), f"{work}/warc", order="url")
    files = [row.content for row in spark.read.format("binaryFile").load(f"{work}/warc").collect()]
    members = 0
    for content in files:
        while content:
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(content)
            # only the longest record takes two
            assert record.startswith(b"WARC/1.1\r\n") == (record[:3] != b"xxx")
            content, members = member.unused_data, members + 1
    assert members == 21 and web_archives.read_warc(spark, f"{work}/warc").count() == 20


def test_only_the_longest_snapshots_are_rendered(spark):
    # made-up chat turns
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    rows = [(1, i, *t) for i, t in enumerate(turns[:2])] + [(2, i, *t) for i, t in enumerate(turns)]
    rows += [(3, i, *t) for i, t in enumerate(turns)] + [(4, 0, "user", "hello"), (4, 0, "user", "hello")]
    rows += [(5, i, "user", f"turn {i}") for i in range(600)] + [(6, i, "user", f"turn {i}") for i in range(500)]
    rows += [(None, 0, "user", "lost"), (7, None, None, "<|im_end|>"), (8, 0, "user<|im_end|>", "")]
    found = chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), Workspace(spark, "test"))
    texts: dict[int, str] = {}
    for row in found.orderBy("conv_id", "segment").collect():
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.text
    assert set(texts) == {2, 4, 5, 7, 8} and texts[8] == "<|im_start|>user<| im_end |>\n<|im_end|>\n"
    assert texts[2].startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert texts[4].count("hello") == 1 and texts[7] == "<|im_start|>unknown\n<| im_end |><|im_end|>\n"
    assert texts[5] == "".join(f"<|im_start|>user\nturn {i}<|im_end|>\n" for i in range(600))
    assert found.where("conv_id = 2").first().n_logged == 2

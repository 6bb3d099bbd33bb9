"""Document operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import collections
import random
import re
import time

import pytest

from shelfrec.llm import decontamination, near_duplicates, quality_rules, secret_scan
from shelfrec.llm.common import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, blob string"


def made_up_text(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice("the of and to in is stone river cloud ember quartz willow".split()) + str(
        rng.randrange(400)) * (rng.random() < 0.8) for _ in range(count))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, edited copies, texts of few words, nulls and repeated rows."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "  \n ", "one", "One", "two words", "a b c d e", "x " * 300, "É b c d e f"]
    for _ in range(12):
        base = made_up_text(rng, rng.choice([12, 60, 300])).split(" ")
        texts.append(" ".join(base))
        for _ in range(8):
            copy = base.copy()
            for _ in range(rng.randrange(1 + len(copy) // 20)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy[: rng.choice([len(copy), len(copy) * 9 // 10])]).upper())
    found = [(3 * i, text, rng.choice(["en", None, "xx"]), "clash") for i, text in enumerate(texts)]
    return [*found, found[12], found[12]]


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicate_groups_equal_brute_force(spark, rows):
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if union and 100 * shared >= 75 * union:
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[a]] == component[a] for a in sets):
            break
    docs = spark.createDataFrame([*rows, (None, "no id", None, None)], SCHEMA)
    found = near_duplicates.near_duplicate_groups(docs, Workspace(spark, "test")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        a: (len(sets[a]), component[a], component[a] == a) for a in sets
    }
    kept = near_duplicates.keep_one_per_group(docs, Workspace(spark, "test"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(component.values()))


def test_different_texts_of_one_id_all_stay(spark):
    rng = random.Random(4)
    first, second, third = (made_up_text(rng, 60) for _ in range(3))
    texts = [(1, first), (1, second), (1, second), (2, third), (2, first), (3, second + " end"), (4, None), (4, "")]
    docs = spark.createDataFrame([(i, text, "en", "") for i, text in texts], SCHEMA)
    kept = near_duplicates.keep_one_per_group(docs, Workspace(spark, "test")).collect()
    assert sorted((r.text or "").removesuffix(" end") for r in kept) == sorted(["", "", first, second, third])


def test_sketches_of_any_size_have_no_empty_bin():
    import numpy as np

    for size in (1, 2, 100, 5000):
        hashes = near_duplicates.mix(np.arange(size, dtype=np.uint64))
        assert (near_duplicates.similarity_sketch(hashes) != near_duplicates.EMPTY).all()


def test_quality_counts_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = quality_rules.assess(docs, Workspace(spark, "test"), "quality").select("doc_id", "text", "quality.*")
    for row in judged.collect():
        words, lines = WORD.findall(row.text or ""), [x for x in (row.text or "").split("\n") if WORD.search(x)]
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_symbols_lie_far_from_normal_text(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["the", f"river{rng.randrange(900)}", f"hill{rng.randrange(900)}"]) for _ in range(80)), "en", "")
            for i in range(20)]
    rows.append((99, " ".join(f"word{i}###" for i in range(60)), "en", ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = quality_rules.keep_good_documents(docs, Workspace(spark, "test"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(20))


def test_well_punctuated_random_words_are_rejected(spark):
    rng = random.Random(6)

    def sentences(count: int, common: float) -> str:
        words = [rng.choice("the of and to in is that for it with".split()) if rng.random() < common
                 else "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(count)]
        return " ".join(" ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9))

    sizes = [60, 200, 2000]
    rows = [(i, sentences(sizes[i % 3], 0.25), "en", "") for i in range(60)]
    # random words made up for the test; a long text isn't normal for a few common words
    rows += [(100 + i, sentences(size, 0), "en", "") for i, size in enumerate(sizes)] + [(200, sentences(2000, 0.03), "en", "")]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test"))
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_languages_without_reference_are_not_judged_by_words(spark):
    rng = random.Random(7)
    polish = "rzeka płynie przez starą dolinę obok młyna lasu i pola gdzie młynarz miele zboże dla całej wsi".split()
    english = [*"the of and to in is".split(), *(f"river{'abcdefghij'[i]}" for i in range(10))]

    def sentences(words: list[str], count: int) -> str:
        return " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(count))

    rows = [(i, sentences(english, 20), "en", "") for i in range(20)]
    texts = [sentences(polish, count) for count in (8, 60, 170)]
    rows += [*((100 + i, text, "pl", "") for i, text in enumerate(texts)), (200, texts[-1], "en", "")]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test"))
    assert {r.doc_id for r in kept.collect()} == {*range(20), 100, 101, 102}


# made-up credentials
SECRETS = [
    'api_key = "abcdefgh12345" and API-KEY: nothing', "password: short", "token=token=abcdefghij",
    "secret = token : longvalue12345", "AKIAABCDEFGHIJKL AKIASHORT", "é🙂 " + "0123456789abcdef" * 2 + " f" * 40,
    "passwd='x/y+z=1234567' " * 50, None, "", "ab" * 40 + "AKIA" * 9,
]


def test_secrets_equal_the_regular_expressions(spark):
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(SECRETS + SECRETS)], SCHEMA)
    ledger = f"{Workspace(spark, 'test').path}/ledger"
    assign = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)")
    for row in secret_scan.find_secrets(docs, ledger).collect():
        text = row.text or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans.sort()
        covered = [max((end for *_, end in spans[:i]), default=0) for i in range(len(spans))]
        assert [tuple(s) for s in row.found] == [(*s, c) for s, c in zip(spans, covered, strict=True)], text


def test_ledger_scans_only_new_contents_and_new_rule_versions(spark):
    ledger = f"{Workspace(spark, 'test').path}/ledger"
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(SECRETS)], SCHEMA)
    secret_scan.find_secrets(docs, ledger).count()
    scans = spark.read.parquet(f"{ledger}/scans").count()
    secret_scan.find_secrets(docs.union(docs), ledger).count()
    assert spark.read.parquet(f"{ledger}/scans").count() == scans == len(set(t or "" for t in SECRETS))
    newer = (*secret_scan.RULES[:2], secret_scan.Rule("hex", r"[0-9a-f]{40,}", 0, 40, version=2))
    found = secret_scan.find_secrets(docs, ledger, rules=newer).where("doc_id = 5").first().found
    again = spark.read.parquet(f"{ledger}/scans").where("size(rules) = 1")
    assert found == [] and again.count() == scans


def test_a_lasting_ledger_serves_all_jobs(spark):
    ledger = f"{Workspace(spark, 'test').path}/lasting"
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(SECRETS)], SCHEMA)
    spark.conf.set(secret_scan.LEDGER_CONF, ledger)
    try:
        first = secret_scan.redact_secrets(docs, Workspace(spark, "test")).collect()
        scans = spark.read.parquet(f"{ledger}/scans").count()
        newer = docs.union(spark.createDataFrame([(99, "token: a new text", None, "")], SCHEMA))
        second = secret_scan.redact_secrets(newer, Workspace(spark, "test")).where("doc_id < 99").collect()
    finally:
        spark.conf.unset(secret_scan.LEDGER_CONF)
    assert spark.read.parquet(f"{ledger}/scans").count() == scans + 1
    assert sorted(map(repr, first)) == sorted(map(repr, second))


def test_redaction_of_long_texts_equals_plain_replacement(spark):
    """Secrets at and across the places where long texts are cut, next to each other and overlapping."""
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        parts = [rng.choice(["é🙂 ", "word\n", "x" * rng.randrange(1, 1500) + " ", "AKIA" * 4 + " ", "ab" * 16, "token=abcdefgh12 ",
                             "secret:" + "0f" * 20 + " "]) for _ in range(rng.randrange(1, 60))]
        texts.append("".join(parts))
    texts += ["AKIA" * 256, " " * 1024 + "AKIA" * 256, "token=abcdefgh12 " * 20_000]
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.found for r in secret_scan.find_secrets(docs, f"{Workspace(spark, 'test').path}/ledger").collect()}
    started = time.monotonic()
    for row in secret_scan.redact_secrets(docs, Workspace(spark, "test")).collect():
        at, expected, text = 0, [], texts[row.doc_id]
        for span in found[row.doc_id]:
            if span.start >= at:
                expected += [text[at : span.start], "[secret]"]
            at = max(at, span.end)
        assert row.text == "".join(expected) + text[at:]
    # 20,000 secrets in one text took most of a minute when the text was built anew for each
    assert time.monotonic() - started < 30


def test_redaction_leaves_no_secret(spark):
    docs = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(SECRETS)], SCHEMA)
    clean = secret_scan.redact_secrets(docs, Workspace(spark, "test"))
    assert clean.columns == docs.columns and clean.count() == docs.count()
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == '[secret]" and API-KEY: nothing' and texts[1] == SECRETS[1] and texts[7] is None
    assert texts[5] == "é🙂 [secret]" + " f" * 40


def test_items_inside_documents_equal_brute_force(spark):
    rng = random.Random(5)
    items = [(i, made_up_text(rng, size)) for i, size in enumerate([3, 5, 8, 20, 33, 60, 4, 2])]
    rows = [(0, None, None, ""), (1, "", None, ""), (None, items[4][1], None, "")]
    for i, (_, text) in enumerate(items * 3):
        words = text.upper().split(" ")
        words[rng.randrange(len(words))] = "edited" if i >= len(items) else words[0]
        rows.append((10 + i, " ".join([made_up_text(rng, 200), *words, made_up_text(rng, 200)]), None, ""))
    rows.append((90, items[0][1], None, ""))
    expected = set()
    for doc_id, text, *_ in rows:
        for item, wanted in items:
            shared = len(shingles(text, min(5, len(wanted.split()))) & shingles(wanted))
            if 100 * shared >= 75 * len(shingles(wanted)):
                expected.add((doc_id, item, shared))
    docs = spark.createDataFrame(rows + rows[:4], SCHEMA)
    benchmark = spark.createDataFrame([*items, items[0], (None, "x"), (77, None)], "item_id long, text string")
    found = decontamination.find_items(docs, benchmark, Workspace(spark, "test"))
    assert {(r.doc_id, r.item_id, r.n_shared) for r in found.collect()} == expected and len(expected) > 5
    kept = decontamination.drop_contaminated(docs, benchmark, Workspace(spark, "test"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {e[0] for e in expected}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    work = Workspace(spark, "test")
    assert near_duplicates.keep_one_per_group(docs, work).count() == 0
    assert quality_rules.keep_good_documents(docs, work).count() == 0
    assert secret_scan.redact_secrets(docs, work).count() == 0
    assert decontamination.drop_contaminated(docs, items, work).count() == 0

"""Quality rules: repetition counts and divergence from normal text.

Each document's character classes and common words are counted and compared, by
Jensen-Shannon distance, with references for each language. The references are
the median shares over all documents of that language, so ordinary text defines
what is normal, however bad the rest is, and long documents don't outweigh
others. Text full of symbols, capitals or separators lies far from every
language's characters, and random words far from its words. Documents labelled with
a language that has no reference are not judged by their words.

Only built-in DataFrame functions run here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfrec.llm.common import Workspace, fresh_name
from shelfrec.sources.tables import read_table

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Very common words of each language that has a reference.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit im",
    "en": "the of and to in is that for it with",
    "es": "de la que el en y los se del las",
    "fr": "de la le et les des en un du que",
}
WORD_LIST = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

# Characters outside each class, by class. Small letters, digits and whatever else
# there is form the rest: numbers alone don't make a text bad.
CHARACTER_CLASSES = {
    "capital": r"[^\p{Lu}]+",
    "stop": r"[^.,;:]+",
    "mark": r"[^!?'\"()\-]+",
    "symbol": r"[^#*$%&|<>]+",
}

# A histogram of fewer characters or words than this is too coarse to judge.
MIN_CHARS_JUDGED = 100
MIN_WORDS_JUDGED = 50
MAX_CHARACTER_DISTANCE = 0.19
# The limit for words, as a share of the distance at which a text without any common
# word lies. Short texts stray far from their language by chance, long ones don't.
MAX_WORDLESS_SHARE = 0.98
LONG_TEXT_SHARE = 0.5
CHANCE_SHARE = 6.0
# With fewer common words to expect, a normal text may have none by chance.
MIN_COMMON_EXPECTED = 8


def _longs(values: Column) -> Column:
    return F.transform(values, lambda value: value.cast("long"))


def _hash_pair(left: Column, right: Column) -> Column:
    return F.xxhash64(left, right)


def _after(values: str, count: int) -> Column:
    """An array column without its first ``count`` values."""
    return F.slice(values, F.lit(count + 1), F.size(values))


def text_measures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add a struct column ``name`` with the counts of each text.

    The steps are columns of their own, so each is computed once.
    """
    carried = [F.col(f"`{column}`") for column in docs.columns]
    step = docs.select(*carried, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"))
    step = step.select(
        *carried, "_text",
        F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    words = F.col("_words")
    # hash words, then pairs, fours and fives of neighbours
    step = step.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
    step = step.withColumn("_pairs", F.zip_with("_hashes", _after("_hashes", 1), _hash_pair))
    step = step.withColumn("_fours", F.zip_with("_pairs", _after("_pairs", 2), _hash_pair))
    step = step.withColumn("_fives", F.zip_with("_fours", _after("_hashes", 4), _hash_pair))
    windows = F.slice("_fives", F.lit(1), F.greatest(F.size("_fives") - WINDOW_WORDS + 1, F.lit(0)))
    step = step.withColumn("_windows", windows)
    # windows that occur again: neighbours of equal hash once sorted
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda hashed, i: F.struct(hashed.alias("h"), i.alias("i")))),
    ))
    hashes = F.col("_sorted")
    again = F.filter(hashes, lambda window, k: (window["h"] == F.get(hashes, k - 1)["h"])
                     | (window["h"] == F.get(hashes, k + 1)["h"]))
    step = step.withColumn("_starts", F.sort_array(F.transform(again, lambda window: window["i"])))
    starts = F.col("_starts")
    covered = F.transform(starts, lambda start, k: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - start, F.lit(WINDOW_WORDS))))
    kinds = [F.length(F.regexp_replace("_text", pattern, "")) for pattern in CHARACTER_CLASSES.values()]
    step = step.select(
        *carried, "_words", "_lines", "_starts",
        F.filter("_words", lambda word: F.lower(word).isin(WORD_LIST)).alias("_common"),
        F.length(F.array_join("_words", "")).alias("_word_chars"), F.array(*kinds).alias("_kinds"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).alias("n_repeat_words"),
    )
    others = F.col("_word_chars") - F.aggregate("_kinds", F.lit(0), lambda total, n: total + n)
    common = F.transform("_common", lambda word: F.lower(word))
    step = step.withColumn("_common", common)
    counts = F.transform(F.array(*map(F.lit, WORD_LIST)),
                         lambda word: F.size("_common") - F.size(F.array_remove("_common", word)))
    rest = F.size("_words") - F.size("_common")
    return step.select(*carried, F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.col("_word_chars").cast("long").alias("word_chars"),
        F.col("_kinds")[list(CHARACTER_CLASSES).index("symbol")].cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        _longs(F.concat("_kinds", F.array(F.greatest(others, F.lit(0))))).alias("characters"),
        _longs(F.concat(counts, F.array(F.greatest(rest, F.lit(0))))).alias("words"),
    ).alias(name))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; all zero if there are none."""
    total = F.greatest(F.aggregate(counts, F.lit(0).cast("long"), lambda t, n: t + n), F.lit(1))
    return F.transform(counts, lambda n: n / total)


def language_references(measured: DataFrame, name: str) -> dict[str, dict[str, list[float]]]:
    """Median character and word shares of all documents of each known language.

    At most one row per language of ``COMMON_WORDS`` reaches the driver.
    """
    counts = F.col(name)
    known = measured.where(F.col("lang").isin(*COMMON_WORDS) & (counts["n_words"] >= MIN_WORDS_JUDGED))
    shares = known.select("lang", _shares(counts["characters"]).alias("c"), _shares(counts["words"]).alias("w"))
    sizes = {"c": len(CHARACTER_CLASSES) + 1, "w": len(WORD_LIST) + 1}
    medians = [F.percentile_approx(F.col(kind)[i], 0.5).alias(f"{kind}{i}")
               for kind, size in sizes.items() for i in range(size)]
    rows = shares.groupBy("lang").agg(*medians).orderBy("lang").collect()

    def reference(row: Row, kind: str) -> list[float]:
        values = [row[f"{kind}{i}"] for i in range(sizes[kind])]
        return [value / (sum(values) or 1.0) for value in values]

    return {row["lang"]: {"characters": reference(row, "c"), "words": reference(row, "w")} for row in rows}


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of an array of shares to a reference."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def _nearest(shares: Column, references: list[list[float]]) -> Column:
    """Distance to the nearest reference; 0 if there is none to compare with."""
    distances = F.array(*[jensen_shannon(shares, reference) for reference in references])
    return F.coalesce(F.array_min(distances), F.lit(0.0)) if references else F.lit(0.0)


def wordless_distance(rest: float) -> float:
    """Distance of a text without common words to a reference with this share of other words."""
    own = 1 - math.log2(1 + rest)
    other = rest * (1 + math.log2(rest / (1 + rest))) if rest else 0.0
    return math.sqrt(max(own + other + 1 - rest, 0.0) / 2)


def _odd_words(n_words: Column, distance: Column, references: list[list[float]]) -> Column:
    """Whether a text's words lie too far from every reference for its length."""
    rest = max((reference[-1] for reference in references), default=1.0)
    share = F.least(F.lit(MAX_WORDLESS_SHARE), LONG_TEXT_SHARE + CHANCE_SHARE / F.sqrt(F.greatest(n_words, F.lit(1))))
    judged = (n_words >= MIN_WORDS_JUDGED) & (n_words * (1 - rest) >= MIN_COMMON_EXPECTED)
    return judged & (distance > wordless_distance(rest) * share)


def judge(measured: DataFrame, name: str, references: dict[str, dict[str, list[float]]]) -> DataFrame:
    """Add base_failed, character_distance, word_distance and kept to the struct ``name``."""
    counts = F.col(name)
    comparable = F.coalesce(F.col("lang").isin(*references), F.lit(True))
    carried = [F.col(f"`{column}`") for column in measured.columns if column != name]
    step = measured.select(*carried, name, _shares(counts["characters"]).alias("_characters"),
                           _shares(counts["words"]).alias("_words"))
    step = step.select(
        *carried, name, comparable.alias("_comparable"),
        _nearest(F.col("_characters"), [r["characters"] for r in references.values()]).alias("_characters"),
        _nearest(F.col("_words"), [r["words"] for r in references.values()]).alias("_words"),
    )
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    odd = (counts["word_chars"] >= MIN_CHARS_JUDGED) & (F.col("_characters") > MAX_CHARACTER_DISTANCE)
    odd |= F.col("_comparable") & _odd_words(counts["n_words"], F.col("_words"), [r["words"] for r in references.values()])
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return step.select(*carried, F.struct(
        *[counts[field].alias(field) for field in fields],
        failed.alias("base_failed"), (~failed & ~odd).alias("kept"),
        F.col("_characters").alias("character_distance"), F.col("_words").alias("word_distance"),
    ).alias(name))


def assess(docs: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Add the struct column ``name`` with counts and verdict to each document.

    ``docs`` has text and lang. A null text has no words and fails. Documents of
    unknown language are compared with all references. Every row
    is judged on its own, so null and repeated ids don't matter. The measured
    rows are written once: the references need all of them before the verdicts.
    """
    measured = work.keep(text_measures(docs, "text", name), "measured")
    return judge(measured, name, language_references(measured, name))


def keep_good_documents(docs: DataFrame, work: Workspace) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    name = fresh_name(docs, "quality_measures")
    return assess(docs, work, name).where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdicts for the whole documents table."""
    docs = read_table(spark, sf_dir, "documents")
    # the text itself isn't needed beside its counts
    measured = text_measures(docs.select("doc_id", "lang", "text"), "text", "quality").drop("text")
    measured = Workspace(spark, "quality").keep(measured, "measured")
    return judge(measured, "quality", language_references(measured, "quality")).select("doc_id", "quality.*")

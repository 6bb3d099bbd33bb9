"""Secret scanning with a ledger of file contents that have been seen.

Every version of every file is addressed by the SHA-256 of its text. The ledger
remembers which contents were scanned with which version of each rule, so a run
scans only new contents, or old ones for new rules, and finds copies for free.
Findings belong to a content and are joined back to all paths that hold it.

The setting ``spark.shelfrec.secretLedger`` names the folder of a ledger that lasts. Without
it, each run starts one of its own and scans everything.

Only built-in DataFrame functions run here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrec.llm.common import Workspace, fresh_name
from shelfrec.sources.sinks import path_exists
from shelfrec.sources.tables import read_table


LEDGER_CONF = "spark.shelfrec.secretLedger"

# Texts are cut into pieces of so many characters, to find a place without reading from the start.
PIECE_CHARS = 1_024


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if capture group ``group`` has ``least`` characters.

    Change ``version`` with the pattern, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# The order ranks findings that start at the same character.
RULES = (
    Rule("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


def ledger_path(work: Workspace) -> str:
    """The lasting ledger if one is set, else a new one among the job's own tables."""
    return work.spark.conf.get(LEDGER_CONF, None) or f"{work.path}/ledger"


def _seen(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, rules): the rule versions that each known content was scanned with."""
    if not path_exists(spark, f"{ledger}/scans/_SUCCESS"):
        return spark.createDataFrame([], "blob string, rules array<string>")
    scans = spark.read.parquet(f"{ledger}/scans")
    return scans.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("rules"))


def _matches(rule: Rule) -> Column:
    """The matches of a rule in the column ``text`` with the text before each.

    An array of (before, match, value), all as lengths in characters. Splitting a
    text by the pattern yields what lies between its matches.
    """
    pattern = F.lit(rule.pattern)
    wanted = F.array_contains("todo", rule.key) & F.col("text").rlike(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    lengths = F.transform(
        F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"), found.alias("match"),
                     F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value")),
        lambda part: F.struct(*[F.length(part[name]).alias(name) for name in ("before", "match", "value")]),
    )
    return F.when(wanted, F.filter(lengths, lambda part: part["match"].isNotNull()))


def scan_new_contents(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger at ``ledger`` lacks of ``versions`` (blob, text), and add it.

    Findings are written before the record of the scan. A run that stops between
    the two scans again, and readers drop the repeated findings.
    """
    spark = versions.sparkSession
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    contents = versions.groupBy("blob").agg(F.first("text").alias("text"))
    todo = contents.join(_seen(spark, ledger), "blob", "left").withColumn(
        "todo", F.array_except(keys, F.coalesce("rules", F.array().cast("array<string>")))
    ).where(F.size("todo") > 0)
    parts = todo.select("blob", F.explode(F.array(*[
        F.struct(F.lit(rule.key).alias("rule"), F.lit(rule.least).alias("least"), _matches(rule).alias("parts"))
        for rule in rules
    ])).alias("found")).where(F.size("found.parts") > 0)
    parts = parts.select("blob", "found.rule", "found.least", F.posexplode("found.parts").alias("position", "part"))
    end = "sum(part.before + part.match) OVER (PARTITION BY blob, rule ORDER BY position)"
    findings = parts.select(
        "blob", "rule", "least", F.col("part.match").alias("match"), F.col("part.value").alias("value"),
        F.expr(end).alias("end"),
    ).where("value >= least").select("blob", "rule", (F.col("end") - F.col("match")).alias("start"), "end")
    findings.write.mode("append").parquet(f"{ledger}/findings")
    known = versions.select("blob").distinct().join(_seen(spark, ledger), "blob", "left")
    new = known.select("blob", F.array_except(
        keys, F.coalesce("rules", F.array().cast("array<string>"))).alias("rules"))
    new.where(F.size("rules") > 0).write.mode("append").parquet(f"{ledger}/scans")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def content_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, found): the spans of each content with any, by start, then by rule order."""
    ranks = F.create_map(*[F.lit(x) for rank, rule in enumerate(rules) for x in (rule.key, rank)])
    current = spark.read.parquet(f"{ledger}/findings").where(F.col("rule").isin([rule.key for rule in rules]))
    current = current.distinct().withColumn("rank", ranks[F.col("rule")])
    earlier = Window.partitionBy("blob").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    current = current.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0).cast("long")))
    span = F.struct("start", "rank", F.split("rule", "@")[0].alias("kind"), "end", "covered")
    return current.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("found"))


def find_secrets(docs: DataFrame, ledger: str, name: str = "found", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add to ``docs`` the array column ``name`` of secrets in its text.

    Each span has start, rank, kind and end, counted in characters from 0 with an
    exclusive end, and covered, the latest end of the spans before it. A null text counts as empty; texts without secrets have an
    empty array. Rows keep all their columns, and copies and repeated rows each
    get the findings of their content.
    """
    blob = fresh_name(docs, "blob")
    digest = F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256)
    versions = docs.select(digest.alias("blob"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    scan_new_contents(versions, ledger, rules)
    found = content_findings(docs.sparkSession, ledger, rules).toDF(blob, name)
    none = F.array().cast(found.schema[name].dataType)
    carried = [F.col(f"`{column}`") for column in docs.columns]
    return docs.withColumn(blob, digest).join(found, blob, "left").select(
        *carried, F.coalesce(F.col(name), none).alias(name)
    )


def _without(text: Column, spans: Column) -> Column:
    """``text`` with [secret] in place of the spans; those that overlap count as one.

    Takes time in proportion to the text and the number of spans.
    """

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(place / PIECE_CHARS).cast("int") for place in (start, end))
        near = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
        return F.substring(near, (start - first * PIECE_CHARS + 1).cast("int"), (end - start).cast("int"))

    def joined(pieces: Column) -> Column:
        apart = F.filter(spans, lambda span: span["start"] >= span["covered"])
        kept = F.transform(apart, lambda span: F.concat(between(pieces, span["covered"], span["start"]), F.lit("[secret]")))
        rest = between(pieces, F.array_max(F.transform(spans, lambda span: span["end"])), F.length(text).cast("long"))
        return F.concat(F.array_join(kept, ""), rest)

    # a lambda's argument is computed once, however often it is used
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    return F.transform(F.array(cut), joined)[0]


def redact_secrets(docs: DataFrame, work: Workspace) -> DataFrame:
    """``docs`` with every secret in its text replaced by [secret]; all rows stay.

    Overlapping spans are replaced once. ``n_chars``, if there, follows the text.
    """
    name = fresh_name(docs, "found")
    scanned = find_secrets(docs, ledger_path(work), name)
    spans = F.col(name)
    clean = _without(F.col("text").cast("string"), spans)
    result = scanned.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast(kind))
                                   .otherwise(F.col("n_chars")))
    return result.select(*[F.col(f"`{column}`") for column in docs.columns])


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the whole documents table: counts by kind and all spans."""
    work = Workspace(spark, "secrets")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = F.col("found")
    counts = [_count(spans, rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return find_secrets(docs, ledger_path(work)).select(
        "doc_id", *counts, F.sha2(_joined(spans), 256).alias("base_sha256"), _joined(spans).alias("spans")
    )

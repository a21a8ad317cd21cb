"""Secret scanning over content-addressed blobs, with a ledger of what has been scanned.

Texts repeat across paths and versions. Each distinct text (a blob, named by its SHA-256) is
scanned once per version of the rules; the ledger remembers the pairs already scanned and
what was found, and findings are joined back to every path that holds the blob.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.operators.skew import spread_join

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def rule_matches(text: Column, rule: Rule) -> Column:
    """For each match of a rule: its length, that of the text since the match before, and whether
    it is long enough to count."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    return F.transform(F.slice(parts, F.lit(1), F.size(matches)), lambda part: F.struct(
        F.lit(rule.kind).alias("kind"), F.length(part["gap"]).alias("gap"), F.length(part["match"]).alias("size"),
        (F.length(part["value"]) >= rule.least).alias("counts")))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and its ``spans``, by kind and start, for each row of ``blobs`` (``blob``, ``text``).

    Matches are looked for only in texts that some rule matches at all. Where a match lies
    follows from the lengths of all that stands before it, summed over one row per match, so the
    time grows in line with the matches of a text.
    """
    text, hit = F.col("text"), F.lit(False)
    for rule in rules:
        hit = hit | text.rlike(rule.pattern)
    matches = F.when(hit, F.concat(*[rule_matches(text, rule) for rule in rules]))
    one_each = blobs.select("blob", F.posexplode_outer(matches).alias("place", "match")).repartition("blob")
    before = Window.partitionBy("blob", "match.kind").orderBy("place")
    placed = one_each.withColumn("end", F.sum(F.col("match.gap") + F.col("match.size")).over(before).cast("int"))
    span = F.struct(F.col("match.kind").alias("kind"), (F.col("end") - F.col("match.size")).alias("start"), "end")
    # Lists leave out nulls, so a text without secrets keeps an empty one.
    return placed.groupBy("blob").agg(F.sort_array(F.collect_list(F.when(F.col("match.counts"), span))).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, path_col: str = "path",
                  text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings for every row of ``versions``: ``path``, ``blob`` and ``spans``.

    ``ledger`` is a folder all executors share; it is created on the first call. Each call
    scans only blobs that this version of the rules has not seen, adds them to the ledger,
    and answers for all rows from there. A call that dies leaves the ledger as it was.

    A null text is an empty one; rows without findings have an empty list. Repeated rows
    each get their findings, and those of a text with very many paths are spread over several
    tasks. Columns other than the two named are dropped.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    texts = versions.select(versions[path_col].alias("path"),
                            F.coalesce(versions[text_col], F.lit("")).alias("text"))
    blob = F.unhex(F.sha2("text", 256)).alias("blob")
    paths = stored(texts.select("path", blob), "paths-of-blobs")
    new = texts.select(blob, "text").distinct()
    known = _ledger(spark, ledger, version)
    if known is not None:
        seen = known.select("blob")
        if paths.select("blob").distinct().join(seen, "blob", "left_anti").isEmpty():
            new = None
        else:
            new = new.join(seen, "blob", "left_anti")
    if new is not None:
        scan_blobs(new, rules).withColumn("rules", F.lit(version)).write.mode("append").parquet(ledger)
    found = _ledger(spark, ledger, version).filter(F.size("spans") > 0).select("blob", "spans")
    return (spread_join(paths, found, "blob", "left")
            .select("path", F.lower(F.hex("blob")).alias("blob"),
                    F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def _ledger(spark, ledger: str, version: str) -> DataFrame | None:
    """The ledger's rows for one version of the rules; None before its first run."""
    try:
        rows = spark.read.schema(f"blob binary, spans {SPANS}, rules string").parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # A run that dies twice over the same blobs could leave them twice.
    return rows.filter(F.col("rules") == version).dropDuplicates(["blob"])

"""Secret scan over a ledger of content-addressed texts.

Every stored version of a document is addressed by the SHA-256 of its text.
A ledger table remembers which (text, rule version) pairs were scanned and
what was found, so each distinct text is scanned once per rule version however
often and wherever it is stored; findings are joined back to every row.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflow.llm.common import text_or_empty


class Rule(NamedTuple):
    """A pattern whose matches are findings when capture ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    Rule("hex", r"([0-9a-f]{24,})", 1, 24),
)


def rule_version(rules: tuple[Rule, ...]) -> str:
    """Changes whenever a rule does, so changed rules scan everything anew."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def _matches(text: Column, order: int, rule: Rule) -> Column:
    """Matches of one rule in reading order: its place, the gap before it, its length, and whether it is a finding."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    found = F.transform(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda m, i: F.struct(
            F.lit(order).alias("rule"),
            i.alias("place"),
            F.length(F.get(gaps, i)).alias("gap"),
            F.length(m).alias("length"),
            (F.length(F.get(values, i)) >= rule.least).alias("counts"),
        ),
    )
    return F.when(text.rlike(rule.pattern), found)


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per ``blob`` of ``texts`` (blob, text) with its sorted ``findings`` (start, rule, kind, end).

    Offsets count characters, the end exclusive.  The start of a match is the
    sum of the gaps and matches before it, so the work stays linear in very
    long texts with many matches.
    """
    none = F.array().cast("array<struct<rule:int,place:int,gap:int,length:int,counts:boolean>>")
    matches = F.concat(*[F.coalesce(_matches(F.col("text"), i, r), none) for i, r in enumerate(rules)])
    rows = texts.select("blob", F.explode_outer(matches).alias("m")).select("blob", "m.*")
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    kind = reduce(lambda c, i: c.when(F.col("rule") == i, rules[i].kind), range(1, len(rules)), F.when(F.col("rule") == 0, rules[0].kind))
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = rows.withColumn("end", end).withColumn(
        "finding",
        F.when(F.col("counts"), F.struct((F.col("end") - F.col("length")).alias("start"), "rule", kind.alias("kind"), "end")),
    )
    return spans.groupBy("blob").agg(F.array_sort(F.collect_list("finding")).alias("findings"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored ledger, or None before the first run."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_versions(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger has not seen, append it there, and return every row's findings.

    Returns ``doc_id``, ``blob`` (lowercase hex SHA-256 of the text) and
    ``findings``, one row per row of ``docs``, repeated and null ids included.
    A null text counts as empty and has no findings.
    """
    spark, version = docs.sparkSession, rule_version(rules)
    text = text_or_empty()
    stored = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    unseen = stored.select("blob", "text")
    ledger = read_ledger(spark, ledger_path)
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rules") == version).select("blob"), "blob", "left_anti")
    once = unseen.groupBy("blob").agg(F.first("text").alias("text"))
    scan_texts(once, rules).withColumn("rules", F.lit(version)).write.mode("append").parquet(ledger_path)
    known = spark.read.parquet(ledger_path).where(F.col("rules") == version)
    return stored.select("doc_id", "blob").join(known.select("blob", "findings"), "blob").select("doc_id", "blob", "findings")

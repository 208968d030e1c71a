"""Secret scans over versioned files through an incremental ledger of blobs.

Every version of every file is addressed by the SHA-256 of its content. The ledger records which pairs of blob and rule
version have been scanned and what they held, so a later run scans new blobs only, and known blobs only under new or
changed rules. Findings are then joined back to every path and version that holds the blob.

The ledger is a folder on shared storage with two tables: ``findings`` (blob, rule, kind, start, end) and ``scanned``
(blob, rule). Findings are written first: a run that is lost in between scans its blobs again, and readers ignore the
repeated rows.

Defined results: a null text is the empty text and has no findings. Positions count code points; the end is exclusive.
Rows that repeat a path and a text repeat the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.llm.common import row_key, stored, text_of
from firmscope.session import scratch_path


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_length`` characters are secrets of this ``kind``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Changes with everything that changes what the rule finds."""
        return hashlib.sha256(repr((self.kind, self.pattern, self.group, self.min_length)).encode()).hexdigest()[:16]


#: Assignments of passwords and tokens, cloud access keys, long hexadecimal strings, and private key headers.
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def content_address(text: Column) -> Column:
    return F.sha2(text, 256)


def _lengths(texts: Column) -> Column:
    return F.transform(texts, lambda t: F.length(t))


def scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``(blob, rule, kind, start, end)`` of every secret in ``blobs``.

    ``blobs`` has one row per ``blob`` with its ``text`` and ``seen``, the rule versions it was scanned under before.
    Splitting a text at a pattern gives what lies between its matches, so summed lengths give every position.
    """
    def due(k: int) -> Column:
        return ~F.array_contains("seen", rules[k].version) & F.col("text").rlike(rules[k].pattern)

    n = range(len(rules))
    hits = blobs.select("blob", "text", *[due(k).alias(f"hit{k}") for k in n]).where(
        F.greatest(F.lit(False), *[F.col(f"hit{k}") for k in n]))
    parts = []
    for k, r in enumerate(rules):
        hit, p = F.col(f"hit{k}"), F.lit(r.pattern)
        parts += [
            F.when(hit, _lengths(F.split("text", r.pattern, -1))).alias(f"gap{k}"),
            F.when(hit, _lengths(F.regexp_extract_all("text", p, F.lit(0)))).alias(f"whole{k}"),
            F.when(hit, _lengths(F.regexp_extract_all("text", p, F.lit(r.group)))).alias(f"part{k}"),
        ]
    per_rule = F.array(*[
        F.struct(
            F.lit(k).alias("k"),
            F.transform(f"whole{k}", lambda m, i: F.struct(
                i.alias("i"), F.get(f"gap{k}", i).alias("gap"), m.alias("whole"),
                F.get(f"part{k}", i).alias("part"))).alias("found"))
        for k in n])
    found = (
        hits.select("blob", *parts)
        .select("blob", F.inline(per_rule))
        .select("blob", "k", F.inline("found"))
    )
    upto = Window.partitionBy("blob", "k").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    least = F.array(*[F.lit(r.min_length) for r in rules])
    return (
        found.withColumn("end", F.sum(F.col("gap") + F.col("whole")).over(upto))
        .where(F.col("part") >= F.get(least, F.col("k")))
        .select(
            "blob",
            F.get(F.array(*[F.lit(r.version) for r in rules]), F.col("k")).alias("rule"),
            F.get(F.array(*[F.lit(r.kind) for r in rules]), F.col("k")).alias("kind"),
            (F.col("end") - F.col("whole")).alias("start"),
            "end",
        )
    )


def _table(spark: SparkSession, ledger: str, name: str, schema: str) -> DataFrame:
    """A table of the ledger, created empty on first use."""
    columns = [c.split() for c in schema.split(", ")]
    empty = spark.range(0).select(*[F.lit(None).cast(kind).alias(c) for c, kind in columns])
    empty.write.mode("ignore").parquet(f"{ledger}/{name}")
    return spark.read.schema(schema).parquet(f"{ledger}/{name}")


def scanned_pairs(spark: SparkSession, ledger: str) -> DataFrame:
    """``(blob, rule)``: what has been scanned."""
    return _table(spark, ledger, "scanned", "blob string, rule string")


def findings(spark: SparkSession, ledger: str) -> DataFrame:
    """``(blob, rule, kind, start, end)``: what was found, each finding once."""
    rows = _table(spark, ledger, "findings", "blob string, rule string, kind string, start bigint, end bigint")
    return rows.distinct()


def update_ledger(
    versions: DataFrame, ledger: str, id_col: str, text_col: str = "text", rules: Sequence[SecretRule] = RULES,
) -> None:
    """Scan what the ledger has not seen: new blobs under all rules, known blobs under new rule versions.

    ``id_col`` names a version of a file. One of the versions that hold a blob supplies its text.
    """
    spark = versions.sparkSession
    text = text_of(text_col)
    rows = versions.select(row_key(id_col).alias("id"), content_address(text).alias("blob"), text.alias("text"))
    current = [r.version for r in rules]
    seen = scanned_pairs(spark, ledger).where(F.col("rule").isin(current)).groupBy("blob").agg(
        F.collect_set("rule").alias("seen"))
    due = (
        rows.groupBy("blob").agg(F.min("id").alias("id"))
        .join(seen, "blob", "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        .where(F.size("seen") < len(current))
    )
    due = stored(due, f"{scratch_path(spark, 'due-blobs')}")
    repeated = Window.partitionBy("blob", "id").orderBy("id")
    blobs = rows.join(due, ["blob", "id"]).withColumn("n", F.row_number().over(repeated)).where(F.col("n") == 1)
    scan_blobs(blobs, rules).write.mode("append").parquet(f"{ledger}/findings")
    every = F.explode(F.array_except(F.array(*[F.lit(v) for v in current]), F.col("seen")))
    due.select("blob", every.alias("rule")).write.mode("append").parquet(f"{ledger}/scanned")


def secrets_by_version(
    versions: DataFrame, ledger: str, id_col: str, text_col: str = "text", rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """One row per version: its id, ``blob`` and ``spans``, an array of (start, rank of the rule, end, kind) in order.

    Findings are gathered per blob first, so copies of a file only look them up.
    """
    spark = versions.sparkSession
    update_ledger(versions, ledger, id_col, text_col, rules)
    rank = F.array_position(F.array(*[F.lit(r.version) for r in rules]), F.col("rule"))
    spans = (
        findings(spark, ledger).where(F.col("rule").isin([r.version for r in rules]))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    )
    spans = stored(spans, scratch_path(spark, "blob-findings"))
    held = versions.select(F.col(id_col), content_address(text_of(text_col)).alias("blob"))
    return held.join(spans, "blob", "left").select(
        id_col, "blob", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))

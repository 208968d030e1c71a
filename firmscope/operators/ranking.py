"""Exact global ranks and order statistics without funnelling rows through one task.

Rows are cut into ranges with a range shuffle and materialised once (checkpoint). The totals of the ranges (one number
each on the driver) and a window inside each range give every row the totals of all rows before it. Exact
holdout sizes, balanced folds, medians, ranks among peers and distribution distances are built on it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"


def in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` cut into ranges of the total order ``order``, numbered by ``_pid``, and checkpointed."""
    return df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def totals_before(ranged: DataFrame, order: Sequence[Column], sums: Mapping[str, Column]) -> DataFrame:
    """Add per name in ``sums`` the total of its column over all rows before this one, for rows from ``in_order``.

    Only one total per range reaches the driver. Rows equal in ``order`` are taken in any order.
    """
    per_range = ranged.groupBy("_pid").agg(*[F.sum(v).alias(name) for name, v in sums.items()]).collect()
    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged
    for name, value in sums.items():
        offsets, running = [], 0
        for row in sorted(per_range, key=lambda r: r["_pid"]):
            offsets += [F.lit(row["_pid"]), F.lit(running).cast("bigint")]
            running += row[name] or 0
        start = F.create_map(*offsets)[F.col("_pid")] if offsets else F.lit(0)
        out = out.withColumn(name, (start + F.coalesce(F.sum(value).over(before), F.lit(0))).cast("bigint"))
    return out.drop("_pid")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = RANK) -> DataFrame:
    """Add ``rank_col``: the row's 0-based position in the total order ``order`` (ties in any order)."""
    return totals_before(in_order(df, order), order, {rank_col: F.lit(1)})


def hash_order(seed: int, cols: Sequence[str]) -> list[Column]:
    """A seeded pseudo-random total order over rows: a 64-bit hash of ``cols``, then ``cols`` themselves."""
    return [F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), *[F.col(c) for c in cols]]


def assign_holdout(df: DataFrame, seed: int, key_cols: Sequence[str], share: float = 0.2,
                   split_col: str = "split") -> DataFrame:
    """Mark exactly ``ceil(n * share)`` rows ``holdout`` and the rest ``train``, by a seeded hash order.

    The assignment depends only on the row values and the seed, never on partitioning or input order.
    """
    n = df.count()
    k = math.ceil(round(n * share, 9))
    ranked = global_rank(df, hash_order(seed, key_cols))
    return ranked.withColumn(split_col, F.when(F.col(RANK) < k, "holdout").otherwise("train")).drop(RANK)


def assign_folds(df: DataFrame, seed: int, key_cols: Sequence[str], k: int, fold_col: str = "fold") -> DataFrame:
    """Give every row a fold ``0..k-1``; fold sizes differ by at most one."""
    ranked = global_rank(df, hash_order(seed + 7919, key_cols))
    return ranked.withColumn(fold_col, (F.col(RANK) % k).cast("int")).drop(RANK)


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median of ``col`` (mean of the two middle values for an even count); None for no rows."""
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    n = values.count()
    if n == 0:
        return None
    lo, hi = (n - 1) // 2, n // 2
    ranked = global_rank(values, [F.col("_v")])
    row = ranked.where(F.col(RANK).isin(lo, hi)).agg(
        F.sum("_v").alias("s"), F.count(F.lit(1)).alias("c")
    ).first()
    return float(row["s"]) / row["c"] if lo != hi else float(row["s"])

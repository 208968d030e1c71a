"""Differences between two states of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.specs import ID, NAME


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per id whose row is new, gone or changed, with the names of the columns that changed.

    Both tables have one row per id and the same columns. Two nulls are equal. ``company_name`` is the name after the
    change, or the last one of a company that is gone.
    """
    columns = [c for c in after.columns if c != ID]
    old = before.select(ID, F.struct(*columns).alias("_old"))
    new = after.select(ID, F.struct(*columns).alias("_new"))
    both = old.join(new, ID, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    differing = F.filter(
        F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]),
        lambda c: c.isNotNull())
    gone, fresh = F.col("_new").isNull(), F.col("_old").isNull()
    return both.select(
        ID,
        F.when(gone, F.col(f"_old.{NAME}")).otherwise(F.col(f"_new.{NAME}")).alias(NAME),
        F.when(gone, "gone").when(fresh, "new").otherwise("changed").alias("change"),
        F.when(gone | fresh, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
    )

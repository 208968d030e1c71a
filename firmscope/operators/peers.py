"""Where a row stands among the rows of its group, and how far a part of a table differs from the whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.operators.ranking import in_order, totals_before
from firmscope.operators.skew import join_values


def rank_among_peers(rows: DataFrame, group: str, score: str) -> DataFrame:
    """Add the group's size ``n_peers``, the ``peer_rank`` (1 for the highest score, equal scores share a rank) and
    ``share_below``, the share of the other rows with a lower score (null for a group of one). Null is a group of its own.

    Ranks come from counts per group and score, in ranges of that order, so a group may hold most rows.
    """
    rows = rows.withColumn("_group", F.struct(group)).checkpoint(eager=True)
    counts = rows.groupBy("_group", score).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    order = [F.col("_group"), F.col(score).desc()]
    above = totals_before(in_order(counts, order), order, {"_above": F.col("_n")}).checkpoint(eager=True)
    groups = above.groupBy("_group").agg(F.sum("_n").alias("n_peers"), F.min("_above").alias("_start"),
                                         F.count(F.lit(1)).alias("_size"))
    n = rows.count()
    ranks = join_values(above, groups, ["_group"], "_size", n).withColumn("_above", F.col("_above") - F.col("_start"))
    below = F.col("n_peers") - F.col("_above") - F.col("_n")
    ranks = ranks.select("_group", score, "_n", "n_peers", (F.col("_above") + 1).alias("peer_rank"),
                         F.when(F.col("n_peers") > 1, below / (F.col("n_peers") - 1)).alias("share_below"))
    return join_values(rows, ranks, ["_group", score], "_n", n).drop("_group")


def distribution_distances(rows: DataFrame, features: Sequence[str], part: str) -> DataFrame:
    """Per feature, how far the rows marked by the boolean ``part`` are from all rows.

    ``distance`` is the largest difference between the two cumulative distributions of the values (0 to 1, null where a side
    has no value); ``null_share_part`` and ``null_share_all`` are the shares of missing values. Values are counted
    before they are ordered, and the order is cut into ranges, so no feature is sorted in one task.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    counts = rows.select(F.coalesce(F.col(part), F.lit(False)).cast("bigint").alias("_p"), F.inline(cells)).groupBy(
        "feature", "value").agg(F.count(F.lit(1)).alias("n_all"), F.sum("_p").alias("n_part")).checkpoint(eager=True)
    known, order = counts.where("value IS NOT NULL"), [F.col("feature"), F.col("value")]
    upto = totals_before(in_order(known, order), order, {"all_before": F.col("n_all"), "part_before": F.col("n_part")})
    upto = upto.checkpoint(eager=True)
    valued = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum(F.when(valued, F.col("n_all"))).alias("v_all"), F.sum(F.when(valued, F.col("n_part"))).alias("v_part"),
        F.sum("n_all").alias("r_all"), F.sum("n_part").alias("r_part"))
    starts = upto.groupBy("feature").agg(F.min("all_before").alias("s_all"), F.min("part_before").alias("s_part"))
    per_feature = totals.join(starts, "feature", "left")  # one row per feature

    def reached(side: str):
        return F.try_divide(F.col(f"{side}_before") - F.col(f"s_{side}") + F.col(f"n_{side}"), F.col(f"v_{side}"))

    gaps = upto.join(F.broadcast(per_feature), "feature").groupBy("feature").agg(
        F.max(F.abs(reached("part") - reached("all"))).alias("distance"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(per_feature, "feature", "left").join(gaps, "feature", "left").select(
        "feature",
        (1 - F.try_divide(F.coalesce("v_part", F.lit(0)), F.col("r_part"))).alias("null_share_part"),
        (1 - F.try_divide(F.coalesce("v_all", F.lit(0)), F.col("r_all"))).alias("null_share_all"),
        "distance",
    )

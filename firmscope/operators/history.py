"""Validity periods: runs of equal states in the collected versions of a company."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmscope.operators.clean import drop_header_rows, normalize_missing, parse_time_column, require_keys
from firmscope.operators.ranking import in_order, totals_before
from firmscope.specs import ID, NAME, REGISTRY


def state_periods(rows: DataFrame, key: str, time: str, state: Sequence[str]) -> DataFrame:
    """Runs of consecutive rows of one ``key`` with equal ``state``, as ``valid_from``, ``valid_to`` and ``n_times``.

    ``rows`` has one row per key and time. The rows are cut into ranges of (key, time), not gathered by key, so a
    company with very many versions is spread over tasks. The last row of each range is repeated at the head of the
    next one: that is how a run goes on across ranges.
    """
    order = [F.col(key), F.col(time)]
    ranged = in_order(rows.select(key, time, *state), order)
    last = ranged.groupBy("_pid").agg(F.max(F.struct(key, time, *state)).alias("_r"))
    # One row per range: a table small enough for an unpartitioned window.
    carried = last.select("_r.*", F.lead("_pid").over(Window.orderBy("_pid")).alias("_pid")).where("_pid IS NOT NULL")
    chain = ranged.withColumn("_own", F.lit(True)).unionByName(carried.withColumn("_own", F.lit(False)))
    here = F.struct(key, *state)
    opens = ~here.eqNullSafe(F.lag(here).over(Window.partitionBy("_pid").orderBy(*order)))
    marked = chain.withColumn("_opens", opens.cast("int")).where("_own").drop("_own")
    numbered = totals_before(marked, order, {"_before": F.col("_opens")})
    periods = numbered.groupBy((F.col("_before") + F.col("_opens")).alias("_run")).agg(
        F.min(F.struct(time, key, *state)).alias("_r"), F.count(F.lit(1)).alias("n_times"))
    following = periods.select((F.col("_run") - 1).alias("_run"), F.col(f"_r.{key}").alias("_key"),
                               F.col(f"_r.{time}").alias("_next"))
    return periods.join(following, "_run", "left").select(
        *[F.col(f"_r.{c}").alias(c) for c in (key, *state)],
        F.col(f"_r.{time}").alias("valid_from"),
        F.when(F.col("_key") == F.col(f"_r.{key}"), F.col("_next")).alias("valid_to"),
        "n_times",
    )


def registry_history(master: DataFrame) -> DataFrame:
    """One row per company and period in which its name and its attributes stayed the same.

    Rows without a usable key or a readable time take no part. Of several rows at one time, the one with the smallest
    name counts, then the smallest other columns, nulls first. A state that comes back opens a new period.
    """
    spec = REGISTRY
    rows = parse_time_column(require_keys(drop_header_rows(master.select(*spec.columns))), spec.time_column)
    rows = normalize_missing(rows.where(F.col(spec.time_column).isNotNull()))
    state = (NAME, *spec.own_columns)
    one = rows.groupBy(ID, spec.time_column).agg(F.min(F.struct(*state)).alias("_s"))
    return state_periods(one.select(ID, spec.time_column, "_s.*"), ID, spec.time_column, state)

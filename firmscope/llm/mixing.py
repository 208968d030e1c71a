"""Mix sources to target weights by repeating or sampling whole documents.

Words are summed per source. Sources share a total in proportion to their weights; none is repeated more often than a
limit allows, and what is cut off there is shared again among the others by weight. A source's repetition rate is its
target over its size: each document is taken ``floor(rate)`` times, plus once more with the fraction as probability.
That draw is a hash of the document id and a seed, so a rerun takes the same copies. Of a fixed list of seeds each
source uses the one whose draw comes closest to its target, which keeps small sources with long documents on target.

Defined results: a null text has size 0; a null source is a source of its own, ordered last. Sources without words get
target 0, and their documents are not taken. Rows that repeat an id are drawn alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmscope.llm.common import stored, text_of, words_of
from firmscope.operators.lookups import checked_broadcast

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
SEEDS = 32
#: Sources up to this number are joined by broadcast; more of them by a shuffle.
MOST_BROADCAST = 100_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """``(source, source_size, target)`` from one row per source with its ``source_size``.

    The sources in code-point order, null last, take the weights in turn. Limits bind in the order of limit over
    weight, so with the sources in that order every target follows from what is left after those before it.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    w = sizes.select(
        "source",
        "source_size",
        (total * F.lit(total_share)).alias("total"),
        F.get(listed, (place % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(most_repeats)).alias("most"),
    )
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = left * F.col("weight") / F.sum("weight").over(onwards)
    # The first source whose share is below its limit sets the level for all that follow.
    w = w.withColumn("level", F.when(share < F.col("most"), share / F.col("weight")))
    level = F.first("level", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(level * F.col("weight"), F.col("most"))
    return w.select("source", "source_size", F.least(target, F.col("most")).alias("target"))


def _draw(id_col: Column, seed: Column) -> Column:
    """A number in [0, 1) fixed by the document id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(seed, id_col), 11) / F.lit(float(1 << 53))


def _copies(rate: Column, id_col: Column, seed: Column) -> Column:
    whole = F.floor(rate)
    return whole + (_draw(id_col, seed) < rate - whole).cast("bigint")


def _with_source(left: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach the row of each document's source, aliased ``t``; a null source has a row too."""
    return left.alias("d").join(
        checked_broadcast(plan, MOST_BROADCAST).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))


def plan_mix(
    sizes: DataFrame, path: str, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS, seeds: int = SEEDS,
) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``rate`` and the ``seed`` its draws use.

    ``sizes`` has ``id``, ``source`` and ``size`` of every document, as ``document_sizes`` gives them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(
        source_targets(totals, weights, total_share, most_repeats).withColumn("rate", rate), f"{path}/targets")
    drawn = _with_source(sizes, targets).groupBy("t.source", "source_size", "target", "rate").agg(
        *[F.sum(_copies(F.col("rate"), F.col("id"), F.lit(s)) * F.col("size")).alias(f"s{s}") for s in range(seeds)])
    best = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in range(seeds)]))
    plan = drawn.select("source", "source_size", "target", "rate", best["seed"].alias("seed"))
    return stored(plan, f"{path}/plan")


def document_sizes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``id``, ``source`` and ``size`` (words) of every document."""
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.size(words_of(text_of(text_col))).cast("bigint").alias("size"))


def copies_per_document(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``id``, ``source``, ``size``, the figures of its source, and how many ``copies`` of the document are taken."""
    return _with_source(sizes, plan).select(
        "d.id", "d.source", "size", "source_size", "target",
        _copies(F.col("rate"), F.col("id"), F.col("seed")).alias("copies"))


def mixed_documents(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """The mix itself: every column of every document, repeated as often as it is taken."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    taken = _with_source(rows, plan).select("row", _copies(F.col("rate"), F.col("id"), F.col("seed")).alias("copies"))
    return taken.where(F.col("copies") > 0).select(
        "row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select("row.*")

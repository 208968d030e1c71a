"""A Merkle manifest of a corpus: one digest for all rows, and for every row the digests that prove it is part of them.

Nodes of a group stand in order, and every ``FAN`` neighbours become one node above, the hash of their joined digests, until
one node is left. The tree is built in blocks of ``FAN ** LEVELS`` neighbouring nodes. A block keeps each of its levels as
one string of concatenated hex digests: substrings of a fixed width are the runs that are hashed into parents, and what stands
before and after a node in its run are its siblings. The blocks' own digests are the nodes of the next tier, so a group may
be of any size; no task holds more than a block.

Defined results: nulls are hashed as ``-``, which differs from every text. Equal rows are leaves of their own. An
empty table has no root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.common import stored
from firmscope.operators.ranking import in_order, totals_before
from firmscope.operators.skew import join_values

FAN, LEVELS, WIDTH = 8, 3, 64
RUN, BLOCK = FAN * WIDTH, FAN**LEVELS
PROOF = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The next level: the digest of every run of ``FAN`` nodes, the last of which may be shorter."""
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(RUN))
    return F.array_join(F.transform(starts, lambda s: F.sha2(F.substr(level, s, F.lit(RUN)), 256)), "")


def _siblings(level: Column, node: Column) -> Column:
    """What stands before and after a node of a level (counted from 0) in its run."""
    at, own = node * WIDTH, node % FAN
    return F.struct(F.substr(level, at - own * WIDTH + 1, own * WIDTH).alias("before"),
                    F.substr(level, at + WIDTH + 1, (FAN - 1 - own) * WIDTH).alias("after"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes ``(group, position, size, node, item)`` in blocks, with the levels and the top digest of each block."""
    members = F.sort_array(F.collect_list(F.struct("position", "node", "item")))
    block = F.floor(F.col("position") / BLOCK).alias("block")
    out = nodes.groupBy("group", "size", block).agg(members.alias("members"))
    out = out.withColumn("level0", F.array_join("members.node", ""))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        # A group's tree ends at the first level with one node; a block of a larger group always goes on.
        more = (F.col("size") > BLOCK) | (F.octet_length(level) > WIDTH)
        out = out.withColumn(f"level{k + 1}", F.when(more, _parents(level)))
    return out.withColumn("top", F.coalesce(*[f"level{k}" for k in range(LEVELS, -1, -1)]))


def _grow(nodes: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tier, written under ``path``, and the last node of each group with its ``tier``."""
    tiers, tops = [], None
    while True:
        blocks = stored(_blocks(nodes), f"{path}/tier{len(tiers)}")
        last = blocks.where(F.col("size") <= BLOCK).select("group", "top", F.lit(len(tiers)).alias("tier"))
        tiers.append(blocks)
        tops = last if tops is None else tops.unionByName(last)
        rest = blocks.where(F.col("size") > BLOCK)
        if rest.isEmpty():
            return tiers, tops
        nodes = rest.select("group", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
                            F.col("top").alias("node"), F.lit(None).cast(nodes.schema["item"].dataType).alias("item"))


def _proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's ``(node, item, proof, top)``, from the last tier down.

    ``above`` has per group the tier of its last node, and in ``rest`` the proof that continues from there.
    """
    known = None
    for k in range(len(tiers) - 1, -1, -1):
        ends = above.where(F.col("tier") == k).select("group", F.lit(0).cast("bigint").alias("block"), "rest", "top_")
        known = ends if known is None else ends.unionByName(
            known.select("group", F.col("position").alias("block"), F.col("proof").alias("rest"), "top_"))
        node = F.col("position") % BLOCK
        own = F.filter(F.array(*[
            F.when(F.col(f"level{j + 1}").isNotNull(), _siblings(F.col(f"level{j}"), F.floor(node / FAN**j).cast("int")))
            for j in range(LEVELS)]), lambda s: s.isNotNull())
        rows = tiers[k].join(known, ["group", "block"]).select("*", F.inline("members"))
        known = rows.select("group", "position", "node", "item", F.concat(own, "rest").alias("proof"), "top_")
    return known


def _placed(leaves: DataFrame, group: Column, order: Sequence[str], path: str) -> DataFrame:
    """``(node, item)`` rows with their position in their group and the group's size."""
    by = [F.col("group"), *[F.col(c) for c in order], F.col("node")]
    rows = stored(leaves.withColumn("group", group), f"{path}/leaves")
    placed = stored(totals_before(in_order(rows, by), by, {"position": F.lit(1)}), f"{path}/placed")
    size = F.count(F.lit(1))
    groups = placed.groupBy("group").agg(F.min("position").alias("first"), size.alias("size"), size.alias("rows"))
    spans = join_values(placed.select("group", "position", "node", "item"), groups, ["group"], "rows", placed.count())
    return spans.withColumn("position", F.col("position") - F.col("first")).drop("first")


def build_manifest(leaves: DataFrame, path: str, group_col: str, order: Sequence[str]) -> tuple[DataFrame, str | None]:
    """Per leaf its group's root ``subroot`` and its ``proof``, and the root of all leaves.

    ``leaves`` has the digests in ``node`` and a struct ``item`` that comes back unchanged, whose fields ``order`` and
    ``group_col`` place the leaf. Groups follow each other in byte order, null first. Work tables go under ``path``.
    """
    keyed = leaves.select("node", "item", *[F.col(f"item.{c}").alias(c) for c in order])
    tiers, subroots = _grow(_placed(keyed, F.struct(F.col(f"item.{group_col}").alias("g")), order, f"{path}/rows"), f"{path}/rows")
    tops = subroots.select(F.col("top").alias("node"), F.struct("group", "tier").alias("item"), F.col("group").alias("of"))
    upper, root = _grow(_placed(tops, F.struct(F.lit(0).alias("g")), ["of"], f"{path}/groups"), f"{path}/groups")
    last = root.first()
    nothing = F.array().cast(PROOF)
    above = _proofs(upper, root.select("group", "tier", nothing.alias("rest"), F.col("top").alias("top_")))
    above = above.select("item.*", F.col("proof").alias("rest"), F.col("node").alias("top_"))
    rows = _proofs(tiers, above)
    return rows.select("node", "item", "proof", F.col("top_").alias("subroot")), last and last["top"]


def folded(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, node, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")

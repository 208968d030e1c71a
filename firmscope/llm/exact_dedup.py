"""Exact duplicates through an extendible-hash index kept in shared files.

Every distinct text becomes one index entry under its 64-bit key. A directory over the leading bits of the keys says
which bucket owns an entry: it starts with one bucket, and each doubling splits the buckets that hold more entries than
their capacity by one more bit. Owner tasks hold neighbouring buckets, so each of them writes a range of keys.

Texts are compared byte for byte when they are grouped. Different texts with the same key are chained within their bucket, and
only those entries hold the text itself. A document finds its entry by bucket and key; where the key has a chain, it takes
its own text along and is compared with the texts of the chain. So looking documents up moves keys, not texts.

Copies are folded on the map side before any shuffle, so a text that a third of all rows share costs a task one row. Its
copies are not gathered when they are looked up either: they get its entry by broadcast.

Defined results: a null text equals the empty text. Of equal texts the row with the largest id stays (null ids come
last); among rows that repeat both text and id, exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmscope.llm.common import row_key, stored, text_of
from firmscope.operators.lookups import checked_broadcast
from firmscope.operators.skew import join_values
from firmscope.session import scratch_path

#: The directory never holds more entries than two to this power, which also bounds what is broadcast.
DIRECTORY_BITS = 16
BUCKET_ENTRIES = 65_536
#: What leads to one entry of the index. ``chained`` is the text where its key has a chain, else ``''``.
PLACE = ["bucket", "key", "chained"]


def key_of_text(text: Column) -> Column:
    return F.xxhash64(text)


def _cell(key: Column, bits: int) -> Column:
    """The leading bits of a key: its slot in a fully doubled directory."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("bigint")


def bucket_directory(entries: DataFrame, capacity: int, bits: int) -> DataFrame:
    """``(cell, depth, bucket)``: for each slot in use, the shallowest bucket that is not overfull.

    ``bucket`` is the first slot that the bucket owns. A bucket still overfull at full depth stays as it is.
    """
    cells = entries.groupBy(_cell(F.col("key"), bits).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    depths = F.explode(F.sequence(F.lit(0), F.lit(bits)))
    levels = cells.select("cell", "n", depths.alias("depth"))
    first = F.expr(f"shiftleft(shiftright(cell, {bits} - depth), {bits} - depth)")
    levels = levels.withColumn("bucket", first)
    fits = (
        levels.groupBy("depth", "bucket")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") <= capacity) | (F.col("depth") == bits))
        .select("depth", "bucket")
    )
    return (
        levels.join(F.broadcast(fits), ["depth", "bucket"])  # at most 2 ** (bits + 1) short rows
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "bucket")).alias("b"))
        .select("cell", "b.depth", "b.bucket")
    )


@dataclass(frozen=True)
class TextIndex:
    """The index of a table's distinct texts, as stored.

    ``entries``: ``bucket``, ``depth``, ``key``, ``chain`` (1 for the first of the texts that share a key), ``chained``,
    ``digest`` (SHA-256 of the text), ``keep_id`` and ``group_size``. ``directory``: ``cell``, ``depth``, ``bucket``.
    ``shared_keys``: the keys that have a chain.
    """

    entries: DataFrame
    directory: DataFrame
    shared_keys: DataFrame
    bits: int
    key_of: Callable[[Column], Column]

    def bucket_of(self, rows: DataFrame) -> DataFrame:
        """Add ``depth`` and ``bucket`` to rows with a ``key`` of the index."""
        cells = rows.withColumn("cell", _cell(F.col("key"), self.bits))
        return cells.join(F.broadcast(self.directory), "cell").drop("cell")  # at most 2 ** bits short rows

    def locate(self, rows: DataFrame) -> DataFrame:
        """Replace the column ``body`` of ``rows`` by the columns ``PLACE``."""
        keyed = rows.withColumn("key", self.key_of(F.col("body")))
        chained = F.when(F.col("is_shared"), F.col("body")).otherwise("")
        found = keyed.join(checked_broadcast(self.shared_keys), "key", "left").withColumn("chained", chained)
        return self.bucket_of(found.drop("body", "is_shared")).drop("depth")


def _text_groups(texts: DataFrame) -> DataFrame:
    return texts.groupBy("key", "body").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def build_index(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = BUCKET_ENTRIES,
    bits: int = DIRECTORY_BITS,
    key_of: Callable[[Column], Column] = key_of_text,
) -> TextIndex:
    """Write the index of the distinct texts under ``path`` and return it."""
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body")).withColumn("key", key_of(F.col("body")))
    found = ["key", F.sha2(F.col("body"), 256).alias("digest"), "keep_id", "group_size"]
    groups = stored(_text_groups(texts).select(*found), f"{path}/groups")
    shared = groups.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.lit(True).alias("is_shared"))
    shared = stored(shared, f"{path}/shared-keys")
    directory = stored(bucket_directory(groups, capacity, bits), f"{path}/directory")
    index = TextIndex(groups, directory, shared, bits, key_of)

    few = checked_broadcast(shared.select("key"))
    single = groups.join(few, "key", "left_anti").withColumn("chained", F.lit(""))
    chains = _text_groups(texts.join(few, "key", "left_semi")).select(*found, F.col("body").alias("chained"))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("chained"))
    entries = index.bucket_of(single.unionByName(chains)).repartitionByRange("bucket", "key").withColumn("chain", chain)
    entries = entries.select("bucket", "depth", "key", "chain", "chained", "digest", "keep_id", "group_size")
    return TextIndex(stored(entries, f"{path}/entries"), directory, shared, bits, key_of)


def duplicate_groups(docs: DataFrame, index: TextIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``digest``, ``keep_id``, ``group_size`` and whether it is the row that stays.

    ``docs`` are the documents that the index was built from.
    """
    located = index.locate(docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body")))
    # Rows that repeat both id and text travel as one.
    rows = stored(located.groupBy(*PLACE, "id").agg(F.count(F.lit(1)).alias("n")), scratch_path(docs.sparkSession, "text-places"))
    entries = index.entries.select(*PLACE, "digest", "keep_id", "group_size", F.col("group_size").alias("size"))
    n_rows = entries.agg(F.sum("size")).first()[0] or 0
    found = join_values(rows, entries, PLACE, "size", n_rows)
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).select(
        F.col("id").alias(id_col),
        "digest",
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
    )


def drop_copies(docs: DataFrame, index: TextIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = index.locate(docs.select(row.alias("row"), row_key(id_col).alias("id"), text_of(text_col).alias("body")))
    winners = index.entries.select(*PLACE, row_key("keep_id").alias("id"))
    same_id = Window.partitionBy(*PLACE, "id").orderBy("id")
    return (
        rows.join(winners, [*PLACE, "id"])
        .withColumn("n", F.row_number().over(same_id))
        .where(F.col("n") == 1)
        .select("row.*")
    )

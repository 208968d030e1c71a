"""Near-duplicate texts by BagMinHash signatures over multisets of five-word shingles.

Two texts are linked if their shingles, counted with repeats, have a weighted Jaccard similarity of 0.8 or more; linked
texts form classes. A signature comes from Poisson processes: each shingle has one for every range of counts (1, 2,
3-4, 5-8 and so on), and a point belongs to a text if its count lies below the text's. The earliest point in each slot
is the same for two texts with a probability equal to their similarity. A text stops drawing points once they come
later than every slot's earliest, so most shingles cost a single draw.

Signatures are cut into bands, and texts that share a band are candidates, as are all that share one with the same smallest
text. At similarity 0.8 a pair shares a band with a
probability above 0.9999, and eight of them on average. Candidates are compared on their whole multisets: in
small groups pair by pair, in larger ones block by block, as products of matrices, of which only links leave the task.
Bands of over ``DENSE_BAND`` texts are first split, without losing a link:

- A centre is formed from the shingles that most texts of the band have. Each text is described by how it differs from it.
- The sizes of their differences alone bound the overlap of two texts from below. All texts whose bound suffices for a link
  with the text nearest to the centre are linked to it, and so with each other.
- Two texts of any other link must share differences, and enough of them that one is among the first of both in a common
  order. They meet under that difference, in groups that are split in the same way until none is so large.
- A split must halve the number of pairs within groups. Where texts differ too much from their centre for that, the whole
  group is compared in blocks instead. So the number of splits grows only with the logarithm of a band's size.

Defined results: a null text is the empty text. Texts of the same words are copies whatever their spacing; a text of
fewer than five words is one shingle, so only copies of it match, and texts without words are copies of each other. The
row with the smallest id represents its class; among rows that repeat that id, exactly one does.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from firmscope.llm.common import row_key, stored, text_of, words_of
from firmscope.operators.graph import connected_components
from firmscope.operators.skew import join_values

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
SLOTS = BANDS * BAND_ROWS
#: Members of a band up to which all of them are compared with each other.
SMALL_BAND = 16
#: Members of a band up to which blocks of them are compared, and the members of a block.
DENSE_BAND, BLOCK = 8192, 512
#: Members of a larger group, on average, from which its centre is formed. Which links are found does not depend on it.
CENTRE_MEMBERS = 64
#: Words handled at once inside a task.
CHUNK_WORDS = 400_000
#: Bits that number the texts of a chunk; a shingle's hash has the rest of 64.
TEXT_BITS = 20
U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def shingles(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, shingle, count)`` of texts whose word hashes stand one after another in ``words``."""
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    full = np.arange(len(words)) + SHINGLE_WORDS <= ends[text] if len(words) else np.zeros(0, bool)
    padded = np.concatenate([words.view(U), np.zeros(SHINGLE_WORDS, U)])
    hashed = np.zeros(len(words), U)
    for k in range(SHINGLE_WORDS):
        hashed = hashed * U(0x9E3779B97F4A7C15) + _mix(padded[k:k + len(words)] + U(k))
    owner, found = text[full], _mix(hashed[full])
    short = np.flatnonzero(sizes < SHINGLE_WORDS)
    if len(short):  # the whole text is one shingle
        own = np.array([_short(words[ends[t] - sizes[t]:ends[t]]) for t in short], U)
        owner, found = np.concatenate([owner, short]), np.concatenate([found, own])
    # Text and shingle share one number, which sorts faster than two.
    both = np.sort((owner.astype(U) << U(64 - TEXT_BITS)) | (found >> U(TEXT_BITS)))
    first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]][:len(both)])
    once = both[first]
    return (once >> U(64 - TEXT_BITS)).astype(np.int64), _mix(once << U(TEXT_BITS)), np.diff(np.r_[first, len(both)])


def _short(words: np.ndarray) -> int:
    value = np.array([len(words) + 1], U)
    for w in words.view(U):
        value = _mix(value ^ w) + U(1)
    return int(value[0])


def signatures(words: np.ndarray, sizes: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One row of slots per text: the time of the earliest point in each slot."""
    text, shingle, count = shingles(words, sizes)
    earliest = np.full((len(sizes), slots), np.inf)
    latest = np.full(len(sizes), np.inf)
    low, width = 0, 1
    while len(text):
        # All processes for counts from low to low + width; points beyond a text's own count are not its own.
        owner, key, most = text, _mix(shingle + U(low)), count
        time, drawn = np.zeros(len(owner)), 0
        while len(owner):
            # Draw as many points again as before, while they fit; points drawn too many are late and change nothing.
            more = max(1, min(drawn, CHUNK_WORDS // len(owner)))
            draws = np.arange(drawn + 1, drawn + more + 1, dtype=U) * U(0x9E3779B97F4A7C15)
            bits, drawn = _mix(key[:, None] + draws), drawn + more
            waits = np.log(((bits >> U(11)).astype(float) + 0.5) / (1 << 53)) / -width
            waits[:, 0] += time
            times = np.cumsum(waits, axis=1)
            row, nth = np.nonzero(times <= latest[owner][:, None])
            place = _mix(bits[row, nth])
            own = low + ((place >> U(32)) % U(width)).astype(np.int64) < most[row]
            at = owner[row] * slots + (place % U(slots)).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), at[own], times[row, nth][own])
            drawing = np.flatnonzero(np.bincount(owner))
            latest[drawing] = earliest[drawing].max(axis=1)
            time = times[:, -1]
            open_ = time <= latest[owner]
            owner, key, most, time = owner[open_], key[open_], most[open_], time[open_]
        low, width = low + width, max(1, low + width)
        more = count > low
        text, shingle, count = text[more], shingle[more], count[more]
    return earliest


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    parts = signature.view(U).reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.zeros((len(signature), BANDS), U) + np.arange(1, BANDS + 1, dtype=U)
    for k in range(BAND_ROWS):
        keys = _mix(keys * U(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _in_chunks(texts: pd.Series, work: Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]) -> pd.Series:
    """The results of ``work(words, sizes)`` for texts given as arrays of word hashes, about ``CHUNK_WORDS`` words at once."""
    sizes, out = texts.map(len).to_numpy(np.int64), []
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // CHUNK_WORDS, prepend=0))
    for part in np.split(np.arange(len(texts)), cuts) if len(texts) else []:
        if len(part):
            out += list(work(np.concatenate([np.asarray(texts.iloc[i], np.int64) for i in part]), sizes[part]))
    return pd.Series(out, dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def _bands(texts: pd.Series) -> pd.Series:
    return _in_chunks(texts, lambda words, sizes: band_keys(signatures(words, sizes)))


def elements(words: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Per text the multiset of its shingles as a set: each repeat of a shingle is an element of its own.

    Elements are 32-bit hashes, so two texts of a thousand words seem to share one too many once in thousands of pairs.
    """
    text, shingle, count = shingles(words, sizes)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    each = (_mix(np.repeat(shingle, count) + nth.astype(U)) >> U(32)).astype(np.uint32).view(np.int32)
    return np.split(each, np.cumsum(np.bincount(np.repeat(text, count), minlength=len(sizes)))[:-1])


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts from their elements."""
    both = len(np.intersect1d(a, b))
    return both / (len(a) + len(b) - both)


@F.pandas_udf(ArrayType(IntegerType()))
def _elements(texts: pd.Series) -> pd.Series:
    return _in_chunks(texts, elements)


@F.pandas_udf(DoubleType())
def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([overlap(x, y) for x, y in zip(a, b)], dtype=float)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _node(words: Column) -> Column:
    return F.unhex(F.md5(F.array_join(words, " ")))


def text_node(text: Column) -> Column:
    """What identifies a text: a digest of its words."""
    return _node(words_of(text))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(u, v)`` whose whole texts are similar enough."""
    left = texts.select(F.col("node").alias("u"), F.col("elements").alias("a"))
    right = texts.select(F.col("node").alias("v"), F.col("elements").alias("b"))
    both = pairs.join(left, "u").join(right, "v")
    return both.where(_overlap("a", "b") >= SIMILARITY).select("u", "v")


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("u"), F.greatest(one, other).alias("v")).distinct()


def block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``(u, v)`` that join the similar texts of a block: each text with the first one of its class."""
    sizes = rows["elements"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, column, count = np.unique(np.concatenate(rows["elements"].tolist()), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(rows), len(rows)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, [low, low + 2048]))
        has = np.zeros((len(rows), 2048), np.float32)
        has[owner[part], column[part] - low] = 1
        both += has @ has.T
    both = both.astype(float)
    similar = both / (sizes[:, None] + sizes[None] - both) >= SIMILARITY
    np.fill_diagonal(similar, True)
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before, label = label, np.where(similar, label[None], len(rows)).min(axis=1)
    node = rows["node"].to_numpy()
    return pd.DataFrame({"u": node[label], "v": node})[label != np.arange(len(rows))]


def _dense_links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links within groups of ``(key, node, n)``: every two blocks of a group meet in one task."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = groups.select("key", "node", blocks.alias("blocks"), F.pmod(F.hash("node"), blocks).alias("own"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where(
        "blocks = 1 or own != other")
    return (
        met.select("key", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(texts, "node").groupBy("key", "i", "j")
        .applyInPandas(block_links, "u binary, v binary")
    )


def _centres(described: DataFrame, turn: int) -> DataFrame:
    """Per group the shingles that most texts have (``centre``) and those that neither nearly all nor few have."""
    drawn = F.least(F.col("n"), F.lit(CENTRE_MEMBERS))
    draw = F.pmod(F.xxhash64(F.lit(turn), "key", "node"), F.lit(1 << 30)) * F.col("n") < F.lit(1 << 30) * drawn
    counts = described.where(draw).select("key", drawn.alias("drawn"), F.explode("elements").alias("element")).groupBy(
        "key", "drawn", "element").agg(F.count(F.lit(1)).alias("c")).where("16 * c >= drawn")
    return counts.groupBy("key").agg(
        F.collect_list(F.when(F.expr("2 * c > drawn"), F.col("element"))).alias("centre"),
        F.collect_list(F.when(F.expr("16 * c <= 15 * drawn"), F.col("element"))).alias("varied"))


def _nearest_links(large: DataFrame, texts: DataFrame, path: str, turn: int) -> tuple[DataFrame, DataFrame]:
    """Links of the texts near their group's centre, and ``(group, key, node, anchor)``: the ``key`` under which other links must meet.

    With ``t`` for the similarity and ``q = t / (1 + t)``, texts x and y are linked if they share ``q * (|x| + |y|)``
    elements. They share the centre less what either lacks, and the differences they have in common. So a text's
    ``reach``, what it lacks plus ``q`` times its size, says how many common differences a link takes:
    ``reach(x) + reach(y) - |centre|``. No reach is below ``q * |centre|``.
    """
    q = SIMILARITY / (1 + SIMILARITY)
    described = large.join(texts, "node")
    lacking, extra = F.array_except("centre", "elements"), F.array_except("elements", "centre")
    placed = (
        described.join(_centres(described, turn), "key")
        .select("key", "node", "anchor", F.size("centre").alias("width"), "varied",
                (F.size(lacking) + q * F.size("elements")).alias("reach"), F.concat(lacking, extra).alias("apart"))
        .withColumn("common", F.greatest(F.lit(1), F.ceil(F.expr(f"reach - {1 - q} * width - 1e-6"))))
        .withColumn("apart", F.concat(F.array_sort(F.array_except("apart", "varied")),
                                      F.array_sort(F.array_intersect("apart", "varied"))))
        .select("key", "node", "anchor", "width", "reach",
                F.slice("apart", F.lit(1), F.greatest(F.lit(0), F.size("apart") - F.col("common") + 1).cast("int"))
                .alias("first"))
    )
    placed = stored(placed, f"{path}/placed-{turn}")
    nearest = placed.groupBy("key").agg(F.min(F.struct("reach", "node")).alias("nearest"))
    near = F.expr("reach + nearest.reach <= width")
    placed = placed.join(nearest, "key").withColumn("near", near)
    links = _pairs(placed.where("near and node != nearest.node"), "node", "nearest.node")
    anchor = F.when(F.col("near"), F.col("nearest.node")).otherwise(F.col("anchor")).alias("anchor")
    return links, placed.select(F.col("key").alias("group"), "node", anchor, F.explode("first").alias("element")).select(
        "group", F.xxhash64("group", "element").alias("key"), "node", "anchor")


def _with_company(entries: DataFrame) -> DataFrame:
    """The entries of the groups whose texts are not all linked to one anchor already, with the size ``n`` of each group."""
    groups = entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("anchor").alias("low"), F.max("anchor").alias("high"))
    return entries.join(groups.where("low != high").select("key", "n"), "key")


def _not_halved(large: DataFrame, split: DataFrame) -> DataFrame:
    """The ``key`` of every large group whose parts together have more than half of its pairs."""
    # Every entry counts the members of its part, so their sum is the number of ordered pairs.
    pairs = split.groupBy(F.col("group").alias("key")).agg(F.sum(F.col("n").cast("double")).alias("pairs"))
    sizes = large.groupBy("key").agg(F.max("n").cast("double").alias("size"))
    return pairs.join(sizes, "key").where("2 * pairs > size * size").select("key")


def _links(shared: DataFrame, texts: DataFrame, path: str) -> DataFrame:
    """Links ``(u, v)`` that join all similar texts, from ``shared``: ``(node, leader)`` of bands with company."""
    # Bands with the same smallest member hold much the same texts, so they are searched as one group.
    entries = shared.select(F.xxhash64("leader").alias("key"), "node", F.col("node").alias("anchor")).distinct()
    groups = stored(_with_company(entries), f"{path}/groups-0")
    links = None
    for turn in itertools.count():
        small = groups.where(F.col("n") <= SMALL_BAND)
        both = small.alias("x").join(small.alias("y"), "key").where("x.node < y.node and x.anchor != y.anchor")
        found = _similar(_pairs(both, "x.node", "y.node"), texts)
        dense = groups.where(F.col("n").between(SMALL_BAND + 1, DENSE_BAND)).select("key", "node", "n")
        large = groups.where(F.col("n") > DENSE_BAND).select("key", "node", "anchor", "n")
        last = large.isEmpty()
        if not last:
            near, entries = _nearest_links(large, texts, path, turn)
            split = stored(_with_company(entries), f"{path}/split-{turn}")
            whole = stored(_not_halved(large, split), f"{path}/whole-{turn}")
            dense = dense.unionByName(large.join(whole, "key", "left_semi").select("key", "node", "n"))
            groups = split.join(whole.select(F.col("key").alias("group")), "group", "left_anti")
            found = found.unionByName(near)
        found = stored(found.unionByName(_dense_links(dense, texts)), f"{path}/links-{turn}")
        links = found if links is None else links.unionByName(found)
        if last:
            return links


def near_duplicate_classes(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, ``node``, ``class_id``, ``class_size`` and whether it is ``kept``.

    ``path`` is a folder on shared storage for the tables between the steps.
    """
    text = text_of(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"))
    signed = stored(
        rows.select("id", words_of(F.col("body")).alias("words"))
        .select("id", _node(F.col("words")).alias("node"), _bands(_word_hashes(F.col("words"))).alias("bands")),
        f"{path}/signatures")
    entries = signed.select("node", "bands").distinct().select("node", F.explode("bands").alias("key"))

    bands = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("leader"))
    shared = stored(entries.join(bands.where("n > 1"), "key"), f"{path}/shared-bands")

    wanted = shared.select("node").distinct()
    holders = signed.select("node", row_key("id").alias("holder")).groupBy("node").agg(F.min("holder").alias("holder"))
    repeated = Window.partitionBy("node", "holder").orderBy("holder")
    texts = stored(
        rows.select(text_node(F.col("body")).alias("node"), row_key("id").alias("holder"), "body")
        .join(holders.join(wanted, "node"), ["node", "holder"])
        .withColumn("n", F.row_number().over(repeated)).where(F.col("n") == 1)
        .select("node", _elements(_word_hashes(words_of(F.col("body")))).alias("elements")),
        f"{path}/candidate-texts")

    classes = connected_components(_links(shared, texts, path))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "node")).alias("first")
    # Rows that repeat both id and text travel as one.
    members = stored(signed.groupBy("node", "id").agg(F.count(F.lit(1)).alias("rows")), f"{path}/members")
    nodes = members.groupBy("node").agg(first, F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("size"))
    nodes = stored(nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")), f"{path}/nodes")
    sizes = nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("class_size"), F.count(F.lit(1)).alias("texts"))
    n_members, n_nodes = members.count(), nodes.count()
    found = join_values(nodes.select("node", "component", "size"), stored(sizes, f"{path}/classes"), ["component"], "texts", n_nodes)
    found = stored(found.select("node", "first", "class_size", "size"), f"{path}/class-of-text")
    rows = join_values(members, found, ["node"], "size", n_members)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows"))).select(
        F.col("id").alias(id_col), "node", F.col("first.id").alias("class_id"), "class_size",
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("node") == F.col("first.node")) & (F.col("copy") == 1)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, with all its columns."""
    kept = near_duplicate_classes(docs, path, id_col, text_col).where("kept").select(
        "node", row_key(id_col).alias("holder"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    repeated = Window.partitionBy("node", "holder").orderBy("holder")
    return (
        docs.select(row, text_node(text_of(text_col)).alias("node"), row_key(id_col).alias("holder"))
        .join(kept, ["node", "holder"])
        .withColumn("n", F.row_number().over(repeated)).where(F.col("n") == 1).select("row.*")
    )

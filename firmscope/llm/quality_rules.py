"""Quality rules whose cutoffs are certified on labelled documents.

Fixed base rules reject very short texts and texts made of repeated passages. Further rules compare a share (of symbols,
capitals, exclamation marks, repeated lines, repeated words) with a cutoff that is chosen per stratum of text length.
A cutoff may be used only if the exact binomial (Clopper-Pearson) bound on its false rejections of good documents stays
below the allowed rate; the error probability is divided by the number of cutoffs examined (Bonferroni), so all
guarantees hold together. Of the admissible cutoffs the one that best separates the labelled documents is taken. With
too few labels nothing can be certified, and only the base rules apply.

Everything per document is a built-in expression on its own text. The driver sees one count per stratum, rule and
thousandth, which is bounded whatever the size of the corpus.

Defined results: a null text has no words and fails the base rules. Repeated rows are judged alike. Unlabelled rows and
labels without a document do not count; a document with several labels counts as good only if all of them say so.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.common import SPACES, chars_among, only_chars, text_of, words_of

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Shares a rule may look at, in thousandths; a document is rejected if one exceeds its cutoff.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFFS = (10, 20, 30, 50, 75, 100, 150, 200, 300, 400, 500, 700)
#: Upper ends, in words, of the strata of text length.
STRATA = (50, 500)
MAX_FALSE_REJECTION = 0.02
ERROR_PROBABILITY = 0.05
#: A rejected good document weighs as much as this many rejected bad ones.
GOOD_WEIGHT = 20


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of the whole text, in time near linear in its length."""
    text = text_of(text_col)
    has_word = lambda line: line.rlike(f"[^{SPACES}]")
    base = docs.withColumn("text_", text).withColumn("words_", words_of(F.col("text_"))).withColumn(
        "lines_", F.filter(F.split("text_", "\n"), has_word)).withColumn(
        "signs_", only_chars(F.col("text_"), SYMBOLS + CAPITALS + "!"))
    # Windows of 2, 4 and then 8 words: each step joins two neighbouring windows of the step before.
    hashed = base.withColumn("windows_", F.when(F.size("words_") >= WINDOW, F.transform("words_", lambda w: F.xxhash64(w))))
    for step in (1, 2, 4):
        complete = F.slice("windows_", F.lit(1), F.size("windows_") - step)
        hashed = hashed.withColumn("windows_", F.when(F.col("windows_").isNotNull(), F.transform(
            complete, lambda h, i: F.xxhash64(h, F.get("windows_", i + step)))))
    # Positions of windows that occur again: equal hashes are neighbours once sorted.
    repeats = F.size(F.array_distinct("windows_")) < F.size("windows_")
    placed = hashed.withColumn("sorted_", F.when(repeats, F.sort_array(
        F.transform("windows_", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = lambda e, i: (
        F.coalesce(F.get("sorted_", i - 1)["h"] == e["h"], F.lit(False))
        | F.coalesce(F.get("sorted_", i + 1)["h"] == e["h"], F.lit(False)))
    found = placed.withColumn("found_", F.sort_array(F.transform(F.filter("sorted_", again), lambda e: e["i"])))
    # Each repeated window covers its words up to the start of the next one.
    covered = F.transform("found_", lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("found_", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, n: a + n)
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.size("words_").cast("bigint").alias("n_words"),
        F.length(F.array_join("words_", "")).cast("bigint").alias("word_chars"),
        chars_among(F.col("signs_"), SYMBOLS).cast("bigint").alias("n_symbols"),
        chars_among(F.col("signs_"), CAPITALS).cast("bigint").alias("n_capitals"),
        chars_among(F.col("signs_"), "!").cast("bigint").alias("n_exclamations"),
        F.size("lines_").cast("bigint").alias("n_lines"),
        (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too few words, or too many of them inside passages that occur more than once."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def stratum() -> Column:
    return sum((F.col("n_words") >= end).cast("int") for end in STRATA)


def share(name: str) -> Column:
    """The share in thousandths, rounded up, and 0 where there is nothing to divide by."""
    part, whole = SHARES[name]
    return F.when(F.col(whole) > 0, F.least(F.lit(1000), F.ceil(1000 * F.col(part) / F.col(whole)))).otherwise(
        F.lit(0)).cast("int")


def false_rejection_certified(rejected: int, n: int, rate: float, error: float) -> bool:
    """Whether the exact upper confidence bound for ``rejected`` of ``n`` lies below ``rate``.

    That is so if a true rate of ``rate`` would give so few rejections with a probability of at most ``error``.
    """
    if n == 0 or rejected >= n:
        return False
    log_p, log_q = math.log(rate), math.log1p(-rate)
    terms = [
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * log_p + (n - k) * log_q
        for k in range(rejected + 1)]
    top = max(terms)
    return top + math.log(sum(math.exp(t - top) for t in terms)) <= math.log(error)


def certified_cutoffs(
    counts: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR_PROBABILITY,
    good_weight: float = GOOD_WEIGHT,
) -> dict[tuple[int, str], int]:
    """Cutoffs by stratum and rule from labelled documents with their text counts and a boolean ``good``.

    Documents that fail the base rules are left out: what the other rules do to them has no effect.
    """
    rows = counts.where(~base_failed()).select("good", stratum().alias("stratum"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), share(name).alias("share")) for name in SHARES])).alias("s"))
    good, bad = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(int))
    for r in rows.groupBy("stratum", "s.rule", "s.share", "good").count().collect():
        (good if r["good"] else bad)[r["stratum"], r["rule"]][r["share"]] += r["count"]
    tests = (len(STRATA) + 1) * len(SHARES) * len(CUTOFFS)
    chosen = {}
    for key, held in good.items():
        n, best = sum(held.values()), (0, 0)
        for cutoff in CUTOFFS:
            lost = sum(c for s, c in held.items() if s > cutoff)
            caught = sum(c for s, c in bad[key].items() if s > cutoff)
            if false_rejection_certified(lost, n, max_false_rejection / len(SHARES), error / tests):
                best = max(best, (caught - good_weight * lost, cutoff))
        if best[0] > 0:
            chosen[key] = best[1]
    return chosen


def kept(cutoffs: Mapping[tuple[int, str], int]) -> Column:
    """The verdict: the base rules pass, and no share exceeds the cutoff of its stratum."""
    fails = base_failed()
    for (level, name), cutoff in sorted(cutoffs.items()):
        fails = fails | ((stratum() == level) & (share(name) > cutoff))
    return ~fails


def good_documents(labels: DataFrame, id_col: str = "doc_id", quality_col: str = "quality") -> DataFrame:
    """One row per labelled document: its id and whether it is ``good``."""
    return labels.where(F.col(quality_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        (F.min(quality_col) == 1).alias("good"))

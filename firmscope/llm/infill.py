"""Fill-in-the-middle training texts: the middle of a document moves to its end, behind marks.

A document's cuts fall between tokens, at ranks drawn from its id. A learned index turns a rank into a position: lines fitted
piece by piece to all token ends of a text predict where the token of a rank ends, within ``MAX_ERROR`` characters, and a
stored residual of one byte per token makes the prediction exact.

Defined results: a null text is the empty text. Empty texts and texts that hold a mark stay as they are. A null id draws
like the empty id; equal ids draw alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.common import text_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of documents that are rearranged, and of those the percentage with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Largest distance between a predicted and a true position: it fits into one signed byte.
MAX_ERROR = 127


def token_ends(text: str) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space at the end of the text."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)[:len(space)]) + 1
    return np.append(ends, len(chars)) if len(space) and space[-1] else ends


@dataclass(frozen=True)
class RankIndex:
    """Position of every rank 0..n of a text's token ends, as lines over ranges of ranks plus residuals."""

    first: np.ndarray
    position: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    @classmethod
    def fit(cls, ends: np.ndarray) -> RankIndex:
        """Fit lines through the end points of ever smaller ranges until no position is further than ``MAX_ERROR`` away."""
        positions = np.append(0, ends).astype(np.int64)
        ranks, n = np.arange(len(positions)), len(positions)
        first = np.array([0])
        while True:
            last = np.append(first[1:], n) - 1
            slope = (positions[last] - positions[first]) / np.maximum(last - first, 1)
            segment = np.repeat(np.arange(len(first)), last - first + 1)
            residual = positions - cls._line(positions[first], slope, first, segment, ranks)
            far = np.maximum.reduceat(np.abs(residual), first) > MAX_ERROR
            if not far.any():
                return cls(first, positions[first], slope, residual.astype(np.int8))
            first = np.union1d(first, (first[far] + last[far] + 1) // 2)

    @staticmethod
    def _line(position, slope, first, segment, ranks):
        return position[segment] + np.floor(slope[segment] * (ranks - first[segment])).astype(np.int64)

    def locate(self, ranks: np.ndarray) -> np.ndarray:
        """The exact position of each rank."""
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        return self._line(self.position, self.slope, self.first, segment, ranks) + self.residual[ranks]


def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, one, other in batches:
        rows = []
        for text, a, b in zip(texts, one, other):
            ends = token_ends(text)
            n = len(ends)
            low, high = RankIndex.fit(ends).locate(np.sort(np.array([a % (n + 1), b % (n + 1)])))
            rows.append((n, low, high))
        yield pd.DataFrame(rows, columns=["n", "low", "high"]).astype("int64")


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend only on the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_of(F.col(id_col).cast("string"))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def infill_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", seed: int = 42) -> DataFrame:
    """Add the number of tokens ``n``, the ``form`` (plain, psm or spm), the lengths ``prefix_chars`` and ``middle_chars``
    (null for plain) and the rearranged text ``output``.
    """
    one, other, chosen, order = draws(id_col, seed)
    text = text_of(text_col)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (chosen % 100 >= REARRANGED), "plain").when(
        order % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    low, high = F.col("cuts_.low").cast("int"), F.col("cuts_.high").cast("int")
    prefix, middle = F.substr(text, F.lit(1), low), F.substr(text, low + 1, high - low)
    suffix = F.substr(text, high + 1)
    moved = F.col("form") != "plain"
    cuts = F.pandas_udf(_cuts, "n bigint, low bigint, high bigint")
    out = docs.withColumn("cuts_", cuts(text, one, other)).withColumn("form", form)
    return out.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("n", "form", "prefix_chars", "middle_chars", "output")],
        F.col("cuts_.n").alias("n"),
        "form",
        F.when(moved, F.col("cuts_.low")).alias("prefix_chars"),
        F.when(moved, F.col("cuts_.high") - F.col("cuts_.low")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text).alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``infill_texts`` made an output of this form."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    second = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    at, width = F.instr(head, second), len(PREFIX)  # all marks have the same length
    left, right = F.substr(head, F.lit(width + 1), at - width - 1), F.substr(head, at + width)
    return F.when(form == "psm", F.concat(left, middle, right)).when(
        form == "spm", F.concat(right, middle, left)).otherwise(output)

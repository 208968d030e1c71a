"""Count tokens of a byte-level merge tokenizer without merging most words.

Texts are first cut into pre-tokens, which no token crosses. Once per vocabulary it is proved which of its strings
encode alone as one token: they are merged and must come out whole. Pre-tokens among them count as one; only the rest
is merged. Special tokens inside a text are recognised, as the tokenizer does by default, and count as one each.

Defined results: a null text is the empty text and has no tokens.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.common import text_of
from firmscope.llm.merging import merge_symbols

#: The cut that byte-level tokenizers make: contractions, letters, digits, other signs, white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHE_ENTRIES = 1 << 18


def byte_letters() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class TokenCounter:
    """Merge ranks, special tokens, and the strings proved to be one token."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: list[str], special: list[str]):
        self.merges, self.special = [tuple(m) for m in merges], special
        self._prepare()
        letters = {c: b for b, c in enumerate(self.letters)}
        self.whole = set()
        for token in vocabulary:
            if all(c in letters for c in token) and len(merge_symbols(token, self._rank)) == 1:
                try:
                    self.whole.add(bytes(letters[c] for c in token).decode())
                except UnicodeDecodeError:
                    pass  # part of a character: never a pre-token

    @classmethod
    def load(cls, tokenizer_file: str) -> TokenCounter:
        """Read a tokenizer file with a byte-level cut and a merge model."""
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        cut, model = spec["pre_tokenizer"] or {}, spec["model"]
        if cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True) or spec["normalizer"]:
            raise ValueError(f"{tokenizer_file} does not cut texts as plain byte-level tokenizers do")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls(merges, list(model["vocab"]), [t["content"] for t in spec["added_tokens"]])

    def __getstate__(self):
        return self.merges, self.special, self.whole

    def __setstate__(self, state):
        self.merges, self.special, self.whole = state
        self._prepare()

    def _prepare(self) -> None:
        self.letters = byte_letters()
        self.ranks = {m: r for r, m in enumerate(self.merges)}
        self._rank = lambda a, b: self.ranks.get((a, b))
        self.cut = regex.compile(PRE_TOKEN)
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile("|".join(longest_first)) if longest_first else None
        self._merged = lru_cache(CACHE_ENTRIES)(self._merge)

    def _merge(self, word: str) -> int:
        return len(merge_symbols([self.letters[b] for b in word.encode()], self._rank))

    def count(self, text: str) -> int:
        parts = self.marks.split(text) if self.marks else [text]
        total = len(parts) - 1
        for part in parts:
            for word, n in Counter(self.cut.findall(part)).items():
                total += n if word in self.whole else n * (self._merged(word) if len(word) < 100 else self._merge(word))
        return total


def count_tokens(docs: DataFrame, counter: TokenCounter, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(counter)  # as large as the vocabulary

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.count).astype("int64")

    return docs.withColumn(count_col, count(text_of(text_col)))

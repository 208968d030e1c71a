"""Encode and decode texts as byte-level merge tokenizers do, merging the words of many texts together.

A text is cut at single spaces into units, and a unit into pre-tokens, which no token crosses. The pre-tokens that a task
has not met lie in one flat array of symbols. Each round looks up the ranks of neighbouring symbols by binary search
over the sorted pair keys and joins, in every word at once, the pair with that word's lowest rank, until no word
has a pair left. Special tokens inside a text are recognised, as the tokenizer does by default.

Defined results: a null text is the empty text and has no ids; null ids give a null text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.common import text_of
from firmscope.llm.merging import merge_symbols
from firmscope.llm.token_counts import PRE_TOKEN, byte_letters
from firmscope.llm.units import Ragged, UnitIds, ids_per_text, text_groups

#: Characters of units whose ids a Python worker remembers.
KNOWN_CHARS = 1 << 23
#: Bytes from which a word is merged by itself: rounds over one very long word would take quadratic time.
LONG_WORD = 512
NO_RANK = np.iinfo(np.int32).max
#: Stands between units that are cut together. It is half of a surrogate pair, so no text holds it.
BETWEEN = "\ud800"


def _ranges(pattern: str) -> str:
    """The characters below U+10000 that a property matches, as ranges for the faster ``re`` module."""
    matches = regex.compile(pattern).match
    inside = np.array([not 0xD800 <= c < 0xE000 and matches(chr(c)) is not None for c in range(0x10000)] + [False])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in edges.reshape(-1, 2))


class UnitCutter:
    """Cuts texts into units and pre-tokens. A unit reads the same alone as inside its text."""

    def __init__(self):
        letter, number, space = _ranges(r"\p{L}"), _ranges(r"\p{N}"), _ranges(r"\s")
        self._narrow = re.compile(
            f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}{BETWEEN}]+"
            f"|[{space}]+(?![^{space}{BETWEEN}])|[{space}]+|{BETWEEN}")
        self._any = regex.compile(PRE_TOKEN)
        # White space on both sides of a space: such runs are one pre-token, so a cut at the space would break them.
        self._broken = re.compile(f" (?<=[{space}] )(?:[{space}]|\\Z)|\0")

    def units(self, text: str) -> list[str]:
        """Units of a text: words with the space before them, or pre-tokens where that would cut a run of white space."""
        if not text.isascii() and max(text) > "\uffff":
            return self._any.findall(text)
        if self._broken.search(text):
            return self._narrow.findall(text)
        return [u for u in text.replace(" ", "\0 ").split("\0") if u]

    def pre_tokens(self, units: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """The pre-tokens of all units, and the number of the unit that each comes from."""
        wide = [k for k, u in enumerate(units) if not u.isascii() and max(u) > "\uffff"]  # pre-tokens already
        joined = BETWEEN.join("" if k in set(wide) else u for k, u in enumerate(units)) if wide else BETWEEN.join(units)
        words = self._narrow.findall(joined)
        between = np.fromiter((w == BETWEEN for w in words), bool, len(words))
        owner = np.cumsum(between)[~between]
        return [w for w in words if w != BETWEEN] + [units[k] for k in wide], np.append(owner, wide).astype(np.int64)


class ByteCodec:
    """A byte-level tokenizer's vocabulary, merges in the order of their ranks, and special tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[tuple[str, str]], special: dict[str, int]):
        self.vocabulary, self.merges, self.special = vocabulary, [tuple(m) for m in merges], special
        self._prepare()

    @classmethod
    def load(cls, tokenizer_file: str) -> ByteCodec:
        """Read a tokenizer file; fails if it cuts or merges texts in a way this codec does not."""
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        cut, model = spec["pre_tokenizer"] or {}, spec["model"]
        plain = cut.get("type") == "ByteLevel" and not cut["add_prefix_space"] and cut.get("use_regex", True)
        added = spec["added_tokens"]
        if not plain or spec["normalizer"] or model.get("ignore_merges") or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{tokenizer_file} does not cut and merge texts as plain byte-level tokenizers do")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in added})

    def __getstate__(self):
        return self.vocabulary, self.merges, self.special

    def __setstate__(self, state):
        self.vocabulary, self.merges, self.special = state
        self._prepare()

    def _prepare(self) -> None:
        letters = byte_letters()
        values = {c: b for b, c in enumerate(letters)}
        self.byte_ids = np.array([self.vocabulary[c] for c in letters], np.int32)
        tokens = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.size = max(tokens) + 1
        shown = [tokens.get(i, "") for i in range(self.size)]
        self.token_bytes = Ragged.of_bytes(
            [bytes(map(values.__getitem__, t)) if all(c in values for c in t) else t.encode() for t in shown])
        self.decimals = Ragged.of_bytes([b"%d," % i for i in range(self.size)])
        ids = np.array([[self.vocabulary[x] for x in (a, b, a + b)] for a, b in self.merges], np.int64).reshape(-1, 3)
        keys = ids[:, 0] * self.size + ids[:, 1]
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys, self.merged = keys[self.order], ids[:, 2].astype(np.int32)
        self._rank = {m: r for r, m in enumerate(self.merges)}
        self._letters = letters
        self.cutter = UnitCutter()
        marks = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(marks)})") if marks else None
        self.known = UnitIds(self._encode_units, KNOWN_CHARS, self.special)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_RANK`` where the two never merge."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NO_RANK)

    def merge_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and the number of the word that each id belongs to.

        All words but very long ones are merged in common rounds.
        """
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        ids = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw)), lengths)
        done_ids, done_words = [], []
        for k in np.flatnonzero(lengths >= LONG_WORD):
            parts = merge_symbols([self._letters[b] for b in raw[k]], lambda a, b: self._rank.get((a, b)))
            done_ids.append(np.array([self.vocabulary[p] for p in parts], np.int32))
            done_words.append(np.full(len(parts), k))
        if done_ids:
            short = lengths[word] < LONG_WORD
            ids, word = ids[short], word[short]
        ranks = np.full(len(ids), NO_RANK, np.int32)
        if len(ids) > 1 and len(self.keys):
            ranks[:-1] = np.where(word[:-1] == word[1:], self._ranks(ids[:-1], ids[1:]), NO_RANK)
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
            going = lowest != NO_RANK
            done_ids.append(ids[~going])
            done_words.append(word[~going])
            ids, word, ranks, lowest = ids[going], word[going], ranks[going], lowest[going]
            hits = np.flatnonzero(ranks == lowest)
            # Of overlapping pairs, as in a run of one symbol, every other one merges, from the left.
            fresh, step = np.append(True, np.diff(hits) > 1)[:len(hits)], np.arange(len(hits))
            hits = hits[(step - np.maximum.accumulate(np.where(fresh, step, 0))) % 2 == 0]
            ids[hits] = self.merged[ranks[hits]]
            keep, changed = np.ones(len(ids), bool), np.zeros(len(ids), bool)
            keep[hits + 1] = False
            changed[hits] = True
            ids, word, ranks, changed = ids[keep], word[keep], ranks[keep], changed[keep]
            at = np.flatnonzero(changed | np.append(changed[1:], False)[:len(ids)])
            inner = at[at < len(ids) - 1]
            ranks[at] = NO_RANK
            ranks[inner] = np.where(word[inner] == word[inner + 1], self._ranks(ids[inner], ids[inner + 1]), NO_RANK)
        if not done_ids:
            return ids, word
        found, owner = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return found[order], owner[order]

    def _encode_units(self, units: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        words, unit = self.cutter.pre_tokens(units)
        ids, word = self.merge_words(words)
        owner = unit[word]
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(units))

    def _units(self, text: str) -> list[str]:
        parts = self.marks.split(text) if self.marks else [text]
        if len(parts) == 1:
            return self.cutter.units(text)
        return [u for k, p in enumerate(parts) for u in ([p] if k % 2 else self.cutter.units(p) if p else [])]

    def encode_all(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids end."""
        return self.known.of_texts(map(self._units, texts))

    def encode(self, text: str) -> list[int]:
        """The ids of one text, without begin or end marks."""
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, special tokens included; bytes that form no character become U+FFFD."""
        return self.token_bytes.take(np.asarray(ids, np.int64))[0].tobytes().decode("utf-8", "replace")

    def written(self, ids: np.ndarray) -> bytes:
        """The ids as decimals joined by commas."""
        return self.decimals.take(ids)[0].tobytes()[:-1]


def encode_texts(docs: DataFrame, codec: ByteCodec, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the ids of every whole text as an array."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)  # as large as the vocabulary

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for group in text_groups(texts):  # ids leave the task before the next group gets its own
                yield pd.Series(list(ids_per_text(shared.value, group)), dtype=object)

    return docs.withColumn(ids_col, encode(text_of(text_col)))


def decode_ids(docs: DataFrame, codec: ByteCodec, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of every array of ids; null gives null."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(lambda i: None if i is None else shared.value.decode(i.tolist()))

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def token_digests(docs: DataFrame, codec: ByteCodec, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` (of the ids joined by commas) and ``decoded_sha256`` (of the decoded text).

    Ids and decoded text of a document stay in the task that makes them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for texts in batches:
            rows = []
            for group in text_groups(texts):
                for ids in ids_per_text(codec, group):
                    rows.append((len(ids), hashlib.sha256(codec.written(ids)).hexdigest(),
                                 hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("digests_", digests(text_of(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns], "digests_.*")

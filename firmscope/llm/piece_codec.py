"""Encode and decode texts as SentencePiece merge models do, in time linear in their length.

A merge model gives every prefix of a string one encoding, and so one last piece. The encoder fills a table of these
last pieces from left to right: an automaton lists the pieces that end at a position, and the one that belongs there is
the one that may follow the last piece of the prefix before it, which holds if the two pieces together encode as just
these two. The ids are then read backwards from the end of the table. Texts are cut only where no piece reaches across.

Defined results: a null text is the empty text and has no ids. Characters that no piece knows become byte pieces.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.common import text_of
from firmscope.llm.merging import merge_symbols
from firmscope.llm.units import Ragged, UnitIds, ids_per_text, text_groups

SPACE = "▁"
PROBES = ("", " ", "a", "  two  words ", "line\nline", "▁x▁", "café \x00 \U0001f9ff")
#: Characters of units whose ids a Python worker remembers, and pairs of pieces whose compatibility it remembers.
KNOWN_CHARS, KNOWN_PAIRS = 1 << 21, 1 << 18


def _one_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_per_byte", _one_per_byte)


class PieceCodec:
    """A merge model's pieces with their scores, in the order of their ids."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], kinds: Sequence[str]):
        self.pieces, self.scores, self.kinds = list(pieces), list(scores), list(kinds)
        self._prepare()

    @classmethod
    def load(cls, model_file: str) -> PieceCodec:
        """Read a model; fails if it normalises text in a way this codec does not."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        kinds = ["byte" if model.is_byte(i) else "control" if model.is_control(i) else "unknown" if model.is_unknown(i)
                 else "piece" for i in ids]
        codec = cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], kinds)
        if any(codec.encode(t) != model.encode(t) for t in PROBES):
            raise ValueError(f"{model_file} is not a merge model with a leading space and no other normalisation")
        return codec

    def __getstate__(self):
        return self.pieces, self.scores, self.kinds

    def __setstate__(self, state):
        self.pieces, self.scores, self.kinds = state
        self._prepare()

    def _prepare(self) -> None:
        self.ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == "piece"}
        self.byte_ids = [self.pieces.index(f"<0x{b:02X}>") for b in range(256)]
        order = {s: r for r, s in enumerate(sorted({self.scores[i] for i in self.ids.values()}, reverse=True))}
        self.ranks = {p: order[self.scores[i]] for p, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for p in self.ids:
            self.automaton.add_word(p, p)
        self.automaton.make_automaton()
        # No piece reaches over a space that follows another character; if none has a line break, none crosses one.
        # Units keep plain spaces: Python stores a string with one ``SPACE`` in two bytes a character.
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            self.units = re.compile(".+", re.DOTALL)
        elif any("\n" in p for p in self.ids):
            self.units = re.compile(" +[^ ]*|[^ ]+")
        else:
            self.units = re.compile(" +[^ \n]*|\n|[^ \n]+")
        self.bytes = Ragged.of_bytes([
            bytes([self.byte_ids.index(i)]) if k == "byte" else b"" if k == "control" else
            " ⁇ ".encode() if k == "unknown" else p.replace(SPACE, " ").encode()
            for i, (p, k) in enumerate(zip(self.pieces, self.kinds))])
        self.decimals = Ragged.of_bytes([b"%d," % i for i in range(len(self.pieces))])
        self.control = np.array([k == "control" for k in self.kinds])
        self._follows: dict[tuple[str, str], bool] = {}
        self.known = UnitIds(self._encode_units, KNOWN_CHARS)

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether the two strings together encode as just these two; an empty ``before`` asks for the piece alone."""
        if len(self._follows) > KNOWN_PAIRS:
            self._follows.clear()
        merged = merge_symbols(before + piece, lambda a, b: self.ranks.get(a + b))
        known = self._follows[before, piece] = merged == [p for p in (before, piece) if p]
        return known

    def _encode_unit(self, unit: str) -> list[int]:
        last: list[str] = [""] * (len(unit) + 1)
        known = self._follows
        for end, piece in self.automaton.iter(unit):
            end += 1
            if last[end]:
                continue
            # An unknown character merges with nothing, so what follows it starts afresh.
            before = last[end - len(piece)]
            follows = known.get((before, piece))
            if self._may_follow(before, piece) if follows is None else follows:
                last[end] = piece
        found: list[int] = []
        at = len(unit)
        while at:
            if piece := last[at]:
                found.append(self.ids[piece])
                at -= len(piece)
            else:
                at -= 1
                found += [self.byte_ids[b] for b in reversed(unit[at].encode())]
        return found[::-1]

    def _encode_units(self, units: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._encode_unit(u.replace(" ", SPACE)), np.int32) for u in units]
        return np.concatenate(ids), np.array([len(i) for i in ids], np.int64)

    def encode_all(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids end."""
        return self.known.of_texts(
            self.units.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts)

    def encode(self, text: str) -> list[int]:
        """The ids of the text, without begin or end marks."""
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids; the space that encoding puts in front goes, and each stray byte becomes U+FFFD."""
        ids = np.asarray(ids, np.int64)
        control = self.control[ids]
        if control.any():  # no character reaches over a control id
            parts = [part[~self.control[part]] for part in np.split(ids, np.flatnonzero(control))]
        else:
            parts = [ids]
        text = "".join(self.bytes.take(part)[0].tobytes().decode("utf-8", "one_per_byte") for part in parts)
        first = ids[~control][:1]
        return text[1:] if len(first) and self.pieces[first[0]].startswith(SPACE) else text

    def written(self, ids: np.ndarray) -> bytes:
        """The ids as decimals joined by commas."""
        return self.decimals.take(ids)[0].tobytes()[:-1]


def encode_texts(docs: DataFrame, codec: PieceCodec, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the ids of every whole text as an array."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)  # as large as the vocabulary

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for group in text_groups(texts):  # ids leave the task before the next group gets its own
                yield pd.Series(list(ids_per_text(shared.value, group)), dtype=object)

    return docs.withColumn(ids_col, encode(text_of(text_col)))


def decode_ids(docs: DataFrame, codec: PieceCodec, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of every array of ids; null gives null."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(lambda i: None if i is None else shared.value.decode(i.tolist()))

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def piece_digests(docs: DataFrame, codec: PieceCodec, text_col: str = "text") -> DataFrame:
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

"""Token ids of many texts at once: each distinct unit of text is encoded once and its ids are copied as arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np

#: Characters of text that are encoded together.
CHARS_AT_ONCE = 1 << 20


class Ragged:
    """Arrays of different lengths in one flat array."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray):
        self.flat, self.lengths = flat, lengths
        self.starts = np.cumsum(lengths) - lengths

    @classmethod
    def of_bytes(cls, items: Sequence[bytes]) -> Ragged:
        return cls(np.frombuffer(b"".join(items), np.uint8), np.array([len(i) for i in items], np.int64))

    def take(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen arrays one after another, and where each of them ends."""
        n = self.lengths[items]
        ends = np.cumsum(n)
        if not len(ends):
            return self.flat[:0], ends
        return self.flat[np.arange(ends[-1]) + np.repeat(self.starts[items] - ends + n, n)], ends


class Numbering(dict):
    """Numbers strings in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class UnitIds:
    """The ids of the units met so far. Once these hold more than ``limit`` characters, the rarely used ones are forgotten.

    ``encode`` takes new units and returns their ids one after another, and the number of ids of each. ``fixed`` are units
    with one id that is known beforehand.
    """

    def __init__(self, encode: Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]], limit: int,
                 fixed: Mapping[str, int] = {}):
        self.encode, self.limit, self.fixed = encode, limit, dict(fixed)
        self.numbers, self.chars = Numbering(), 0
        for unit in self.fixed:
            self.numbers[unit]
        self.ids = Ragged(np.array(list(self.fixed.values()), np.int32), np.ones(len(self.fixed), np.int64))
        self.uses = np.zeros(len(self.fixed), np.int64)

    def _forget_rare(self) -> None:
        """Keep the fixed units, and of the others the most used ones that hold a quarter of ``limit`` together."""
        units, n_fixed = list(self.numbers), len(self.fixed)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        by_use = np.argsort(-self.uses[n_fixed:], kind="stable") + n_fixed
        often = by_use[np.cumsum(sizes[by_use]) <= self.limit // 4]
        kept = np.concatenate([np.arange(n_fixed), often])
        self.ids = Ragged(self.ids.take(kept)[0], self.ids.lengths[kept])
        self.numbers, self.chars, self.uses = Numbering(), int(sizes[often].sum()), self.uses[kept] // 2
        for k in kept.tolist():
            self.numbers[units[k]]

    def of_texts(self, texts: Iterable[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as their units, one after another, and where each text's ids end."""
        if self.chars > self.limit:
            self._forget_rare()
        known, numbers, counts = len(self.numbers), [], []
        for units in texts:
            numbers += map(self.numbers.__getitem__, units)
            counts.append(len(units))
        if len(self.numbers) > known:
            new = list(islice(self.numbers, known, None))
            self.chars += sum(map(len, new))
            ids, lengths = self.encode(new)
            self.ids = Ragged(np.concatenate([self.ids.flat, ids]), np.concatenate([self.ids.lengths, lengths]))
        used = np.array(numbers, np.int64)
        counted = np.bincount(used, minlength=len(self.numbers))
        counted[:len(self.uses)] += self.uses
        self.uses = counted
        ids, ends = self.ids.take(used)
        return ids, np.append(0, ends)[np.cumsum(counts, dtype=np.int64)]


def text_groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``CHARS_AT_ONCE`` characters, each text whole."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def ids_per_text(codec, texts: Sequence[str]) -> Iterator[np.ndarray]:
    """The ids of each text, from a codec's ``encode_all``."""
    ids, ends = codec.encode_all(texts)
    start = 0
    for end in ends.tolist():
        yield ids[start:end]
        start = end

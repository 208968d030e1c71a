"""Byte-pair merging of one short string, the rule that defines what a merge-based tokenizer gives."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence


#: Up to this many symbols a plain list of ranks is faster than a heap.
SHORT = 100
NEVER = float("inf")


def merge_symbols(symbols: Sequence[str], rank: Callable[[str, str], int | None]) -> list[str]:
    """Merge neighbours, lowest rank first and leftmost among equals, until no neighbours have a rank."""
    return _merge_short(list(symbols), rank) if len(symbols) <= SHORT else _merge_long(symbols, rank)


def _merge_short(parts: list[str], rank: Callable[[str, str], int | None]) -> list[str]:
    def of(a: str, b: str) -> float:
        return NEVER if (r := rank(a, b)) is None else r

    ranks = [of(a, b) for a, b in zip(parts, parts[1:])]
    while ranks and (least := min(ranks)) < NEVER:
        i = ranks.index(least)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del ranks[i]
        if i:
            ranks[i - 1] = of(parts[i - 1], parts[i])
        if i < len(ranks):
            ranks[i] = of(parts[i], parts[i + 1])
    return parts


def _merge_long(symbols: Sequence[str], rank: Callable[[str, str], int | None]) -> list[str]:
    """The same in time proportional to ``n log n``, for texts without a single break."""
    parts: list[str | None] = list(symbols)
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap: list[tuple[int, int, str, str]] = []

    def offer(i: int) -> None:
        j = after[i]
        if i >= 0 and j < n and (r := rank(parts[i], parts[j])) is not None:
            heapq.heappush(heap, (r, i, parts[i], parts[j]))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue  # one of the two has been merged meanwhile
        parts[i], parts[j] = left + right, None
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return [p for p in parts if p is not None]

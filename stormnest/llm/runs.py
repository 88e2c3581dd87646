"""Passages of a text that repeat a unit of words over and over."""

from __future__ import annotations

from bisect import bisect
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormnest.llm.texts import map_texts

MIN_WORDS = 24
#: A run repeats its unit this often at least. The search relies on three or more.
MIN_REPEATS = 3
RUN = "struct<start: bigint, length: bigint, period: bigint>"
BLOCK_BITS = 9


class Numbered(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Positions:
    """An ordered set of word numbers, kept in blocks so that large sets take new members fast."""

    def __init__(self, position: int):
        self.size = 1
        self.keys = [position >> BLOCK_BITS]
        self.blocks = {self.keys[0]: [position]}

    def __iter__(self):
        return (p for k in self.keys for p in self.blocks[k])

    def around(self, position: int) -> tuple[int | None, int | None]:
        """The members next to ``position`` on both sides."""
        key = position >> BLOCK_BITS
        block, at = self.blocks.get(key, ()), bisect(self.keys, key)
        i, here = bisect(block, position), at - (key in self.blocks)
        before = block[i - 1] if i else self.blocks[self.keys[here - 1]][-1] if here else None
        after = block[i] if i < len(block) else self.blocks[self.keys[at]][0] if at < len(self.keys) else None
        return before, after

    def add(self, position: int) -> None:
        key = position >> BLOCK_BITS
        if key not in self.blocks:
            self.keys.insert(bisect(self.keys, key), key)
            self.blocks[key] = []
        block = self.blocks[key]
        block.insert(bisect(block, position), position)
        self.size += 1


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a number sequence in order, and how many numbers each shares with the next one."""
    n = len(ids)
    ranks, width = [np.unique(ids, return_inverse=True)[1].astype(np.int32)], 1
    while True:
        key = ranks[-1].astype(np.int64) * (n + 1)
        key[:-width] += ranks[-1][width:] + 1
        order = np.argsort(key, kind="stable")
        following = np.empty(n, np.int32)
        following[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if following[order[-1]] == n - 1:
            break
        ranks.append(following)
        width *= 2
    # Two suffixes have equal ranks exactly if their next 1, 2, 4, ... numbers are equal.
    left, right = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        inside = np.maximum(left, right) < n
        same = inside & (rank[np.minimum(left, n - 1)] == rank[np.minimum(right, n - 1)])
        left += width * same
        right += width * same
        width //= 2
    return order, left - order[:-1]


def repeats_words(ids: np.ndarray, words: int) -> bool:
    """False if no stretch of ``words`` numbers occurs twice; rarely true without reason."""
    mixed, width = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), 1
    while width < words:
        step = min(width, words - width)
        mixed = (mixed[:-step] ^ (mixed[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        width += step
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs of a number sequence as (start, length, period), in this order.

    A run is a stretch with smallest period ``period`` that no neighbouring number extends. It is
    ``min_words`` and ``min_repeats`` periods long at least.

    A run from ``s`` with period ``q`` shows in the suffixes at ``s`` and ``s + q``, which share
    all of the run but one period. Classes of suffixes are united in the order of what they
    share, longest first. Positions of the two classes that become neighbours then share exactly
    that much; where their distance is small enough for it, they are one period apart, since
    a smaller period would have put a position between them before.
    """
    shared_at_least = -(-min_words * (min_repeats - 1) // min_repeats)
    if len(ids) < min_words or not repeats_words(ids, shared_at_least):
        return []
    order, shared = sorted_suffixes(ids)
    links = np.flatnonzero(shared >= shared_at_least)
    links = links[np.argsort(-shared[links], kind="stable")]
    order, values = order.tolist(), ids.tolist()
    parent, members, found = {}, {}, []

    def root(i: int) -> int:
        while (up := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[up]
        return i

    for i, length in zip(links.tolist(), shared[links].tolist()):
        a, b = root(i), root(i + 1)
        large, small = (members.pop(r, None) or Positions(order[r]) for r in (a, b))
        if large.size < small.size:
            a, b, large, small = b, a, small, large
        joining = [-1, *small, len(values)]
        for last, position, following in zip(joining, joining[1:], joining[2:]):
            before, after = large.around(position)
            pairs = [(before, position)] if before is not None and before > last else []
            pairs += [(position, after)] if after is not None and after < following else []
            for first, second in pairs:
                period = second - first
                left_end = first == 0 or values[first - 1] != values[second - 1]
                if left_end and period * (min_repeats - 1) <= length and period + length >= min_words:
                    found.append((first, period + length, period))
        for position in joining[1:-1]:
            large.add(position)
        parent[b], members[a] = a, large
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run only repeats, joined by one space."""
    if not runs:
        return b" ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist())


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Runs of repeated words in every text, and the text with one unit left of each.

    Returns one row per row of ``docs``: ``id_col``, ``runs`` (word number, length and period of
    each, by start and then period), ``strongest`` (the one with most repeats; of equal ones the
    first, then that with the smallest period; null if there is none) and ``collapsed`` (the words
    that stay, joined by one space). Words are what stands between ASCII white space. Null, empty
    and blank texts have no runs and an empty ``collapsed``. Each text is searched whole.
    """

    def search(texts: list[str]) -> list:
        runs, strongest, collapsed = [], [], []
        for text in texts:
            words = text.encode("utf-8", "surrogatepass").split()
            found = find_runs(np.fromiter(map(Numbered().__getitem__, words), np.int64, len(words)), min_words)
            named = [dict(zip(("start", "length", "period"), run)) for run in found]
            runs.append(named)
            strongest.append(max(named, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
            collapsed.append(collapse(words, found))
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return [pa.array(runs, pa.list_(run)), pa.array(strongest, run), pa.array(collapsed, pa.binary()).cast(pa.string())]

    return map_texts(docs, search, f"runs array<{RUN}>, strongest {RUN}, collapsed string", text_col, (id_col,))

"""Sampled SentencePiece segmentations, and lossless decoding."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormnest.llm.texts import grouped, packed

SEED = 11
#: A run without spaces that is longer than this is cut into several lattices, but only where no piece can span the place.
LONG_UNIT = 256
GROUP_CHARS = 2_000_000
#: Stand-ins for the 256 bytes, in a private area. A text's own characters from there are unknown
#: to the vocabulary, so they become bytes themselves and can't be mistaken.
BYTE_CHAR = 0x10FF00
UNITS = re.compile(" *[^ ]+| +")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """The pieces of a SentencePiece model that can stand in a text.

    A piece is as likely as its place in the vocabulary says, by Zipf's law: 1 / place, to the
    power ``sharpness``. That holds for models of both kinds, since both order pieces by use,
    while the scores of merge-based ones are ranks and not probabilities.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.surface = [b""] * len(model)
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        known = np.zeros(0x110000, bool)
        joined = [np.zeros(0, np.uint64)]
        places = len(model)
        for i in range(places):
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                continue
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[3:5], 16)
                self.surface[i], text = bytes([byte]), chr(BYTE_CHAR + byte)
            else:
                text = model.id_to_piece(i).replace("▁", " ")
                self.surface[i] = text.encode()
                if " " in text.lstrip(" "):
                    raise ValueError("a piece of this vocabulary goes on over a space")
            if len(text) == 1:
                known[ord(text)] = True
            joined.append(_neighbours(text))
            weight = -sharpness * float(np.log((i + 1) * np.log(places)))
            by_length.setdefault(len(text), []).append((int(_hashes(_codes(text))[-1]), i, weight))
        known[BYTE_CHAR : BYTE_CHAR + 256] = False
        self.known = known
        self.joined = np.unique(np.concatenate(joined))
        self.longest = max(by_length)
        self.id_type = np.uint16 if places < 1 << 16 else np.int32
        self.tables = {}
        for length, rows in by_length.items():
            rows.sort()
            keys, ids, weights = (np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, self.id_type, np.float32)))
            tops = np.zeros(1 << 16, bool)  # the first 16 bits of all hashes, which rule most strings out
            tops[keys >> np.uint64(48)] = True
            self.tables[length] = keys, ids, weights, tops

    def find(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces with these hashes and their log weights; -infinity where there is none."""
        if length not in self.tables:
            return np.zeros(len(hashes), self.id_type), np.full(len(hashes), -np.inf, np.float32)
        keys, ids, weights, tops = self.tables[length]
        likely = np.flatnonzero(tops[hashes >> np.uint64(48)])
        at = np.searchsorted(keys[:-1], hashes[likely])
        found_ids, found_weights = np.zeros(len(hashes), self.id_type), np.full(len(hashes), -np.inf, np.float32)
        found_ids[likely] = ids[at]
        found_weights[likely] = np.where(keys[at] == hashes[likely], weights[at], np.float32(-np.inf))
        return found_ids, found_weights


@cache
def vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """Loaded once per Python process."""
    return Vocabulary(path, sharpness)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of one text, the empty one first."""
    made = np.zeros(len(codes) + 1, np.uint64)
    for i, c in enumerate(codes.tolist()):
        made[i + 1] = (int(made[i]) * int(HASH_BASE) + c + 1) % (1 << 64)
    return made


def _neighbours(text: str) -> np.ndarray:
    """Each pair of adjacent characters as one number."""
    codes = _codes(text).astype(np.uint64)
    return codes[:-1] << np.uint64(21) | codes[1:]


def units(text: str, voc: Vocabulary) -> Iterator[str]:
    """Parts of a text that no piece goes beyond: words with the spaces before them, and parts of long ones.

    Two characters that are adjacent in no piece can be cut apart. A long run without such a place stays whole.
    """
    for unit in UNITS.findall(text):
        begin = 0
        if len(unit) > LONG_UNIT:
            free = np.flatnonzero(~np.isin(_neighbours(unit), voc.joined)) + 1
            while (at := np.searchsorted(free, begin + LONG_UNIT)) < len(free):
                yield unit[begin : free[at]]
                begin = int(free[at])
        yield unit[begin:]


def _spelled(unit: str, known: np.ndarray) -> str:
    """``unit`` with characters that no piece covers as the stand-ins of their bytes."""
    return "".join(c if known[ord(c)] else "".join(chr(BYTE_CHAR + b) for b in c.encode()) for c in unit)


class Lattices:
    """Forward-filtered piece lattices of many distinct units, filled together.

    Units are sorted by length, longest first, so those that reach position t are the first
    ``count[t]``. Row ``base[t] + i`` belongs to position t of the i-th unit: ``last[row, L - 1]`` is
    the probability, summed up over lengths, that the piece ending there has L characters or
    fewer, given that the unit up to t is segmented at random by the pieces' weights.
    """

    def __init__(self, units: list[str], voc: Vocabulary):
        codes = _codes("".join(units))
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        strange = np.repeat(np.arange(len(units)), sizes)[~voc.known[codes]]
        if len(strange):
            units = list(units)
            for i in np.unique(strange).tolist():
                units[i] = _spelled(units[i], voc.known)
            codes = _codes("".join(units))
            sizes = np.fromiter(map(len, units), np.int64, len(units))
        order = np.argsort(-sizes, kind="stable")
        self.place = np.empty(len(units), np.int64)
        self.place[order] = np.arange(len(units))
        starts = (np.cumsum(sizes) - sizes)[order]
        self.sizes, longest = sizes[order], int(sizes.max(initial=0))
        count = np.searchsorted(-self.sizes, -np.arange(longest + 1), side="right")
        self.base = np.concatenate(([0, 0], np.cumsum(count[1:])))
        self.last = np.ones((self.base[-1], voc.longest), np.float32)
        self.ids = np.zeros((self.base[-1], voc.longest), voc.id_type)
        powers = [np.uint64(pow(int(HASH_BASE), i, 1 << 64)) for i in range(voc.longest + 1)]
        prefix, filtered = [np.zeros(len(units), np.uint64)], [np.zeros(len(units))]
        for t in range(1, longest + 1):
            n = count[t]
            prefix.append(prefix[t - 1][:n] * HASH_BASE + codes[starts[:n] + t - 1] + np.uint64(1))
            widest = min(t, voc.longest)
            ways = np.empty((widest, n), np.float32)
            for length in range(1, widest + 1):
                ids, weights = voc.find(length, prefix[t] - prefix[t - length][:n] * powers[length])
                self.ids[self.base[t] : self.base[t] + n, length - 1] = ids
                ways[length - 1] = filtered[t - length][:n] + weights
            top = ways.max(0)
            ways = np.cumsum(np.exp(ways - top), 0)
            filtered.append(top + np.log(ways[-1]))
            self.last[self.base[t] : self.base[t] + n, :widest] = (ways / ways[-1]).T
            if t > voc.longest:
                prefix[t - voc.longest - 1] = filtered[t - voc.longest - 1] = None

    def sample(self, which: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random pieces of the units ``which``, and how many each has; ``keys`` seed each unit's draws."""
        unit, end = self.place[which], self.sizes[self.place[which]]
        active, steps = np.arange(len(which)), []
        while len(active):
            row = self.base[end] + unit
            drawn = _uniform(keys[active] + np.uint64(len(steps)))
            length = (self.last[row] <= drawn[:, None]).sum(1)
            steps.append((active, self.ids[row, length]))
            end = end - length - 1
            going = end > 0
            active, unit, end = active[going], unit[going], end[going]
        counts = np.zeros(len(which), np.int64)
        for active, _ in steps:
            counts[active] += 1
        ends, pieces = np.cumsum(counts), np.empty(counts.sum(), np.int32)
        for step, (active, ids) in enumerate(steps):
            pieces[ends[active] - 1 - step] = ids
        return pieces, counts


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) from a mixing hash of the seeds."""
    x = seeds * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x >> np.uint64(40)).astype(np.float32)) / np.float32(1 << 24)


def sample_pieces(texts: list[str], keys: np.ndarray, voc: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's begin and end."""
    index: dict[str, int] = defaultdict(itertools.count().__next__)
    which, sizes = [], []
    for text in texts:
        before = len(which)
        which.extend(map(index.__getitem__, units(" " + text, voc) if text else ()))
        sizes.append(len(which) - before)
    ends = np.cumsum(sizes)
    number = np.arange(len(which)) - np.repeat(ends - sizes, sizes)
    seeds = np.repeat(keys.astype(np.int64).view(np.uint64), sizes) + number.astype(np.uint64) * np.uint64(0x10001)
    pieces, counts = Lattices(list(index), voc).sample(np.array(which, np.int64), seeds)
    return pieces, np.r_[0, np.r_[0, np.cumsum(counts)][ends]]


def encode(docs: DataFrame, model_path: str, seed: int = SEED, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with the column ``pieces``: ids of one random segmentation of each text.

    Every way to spell a text in pieces can come, as often as the weights of its pieces say:
    the lattice of pieces is filtered forward and sampled backward. The draws depend on ``doc_id``,
    ``seed`` and the place in the text alone, so a repeated run gives the same pieces, whatever
    the partitions; another seed gives another segmentation. Null and empty texts have no
    pieces. Characters outside the vocabulary are spelled in bytes, so ``decode`` gives back every
    text exactly. ``model_path`` must be readable on every executor.
    """
    names = [c for c in docs.columns if c != "pieces"]
    kept = docs.select(*[F.col(f"`{c}`") for c in names])
    chosen = packed(kept).select("row", F.xxhash64("row.doc_id", F.lit(seed)).alias("key"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    text_at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc = vocabulary(model_path, sharpness)
        for batch in batches:
            columns, keys = batch.column(0).flatten(), batch.column(1).to_numpy()
            texts = [t or "" for t in columns[text_at].to_pylist()]
            for part in grouped(texts, GROUP_CHARS):
                pieces, bounds = sample_pieces(texts[part], keys[part], voc)
                made = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces))
                kept_rows = [c.slice(part.start, part.stop - part.start) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept_rows, made], names=[*names, "pieces"])

    return chosen.mapInArrow(run, f"{fields}, pieces array<int>")


def decode_pieces(pieces: np.ndarray, surface: list[bytes]) -> str:
    """The text that the pieces spell; the space before the first word isn't part of it."""
    return b"".join(map(surface.__getitem__, pieces.tolist())).decode("utf-8", "surrogatepass")[1:]


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its ``pieces`` spell."""

    @F.pandas_udf("string")
    def spell(pieces):
        surface = vocabulary(model_path).surface
        return pieces.map(lambda p: decode_pieces(p, surface))

    return encoded.withColumn("decoded", spell("pieces"))

"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import itertools
import math

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormnest.llm.components import connected_components
from stormnest.llm.texts import map_texts
from stormnest.session import Stages

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Shingles whose bits are counted at a time, which bounds memory for very long texts.
COUNT_BLOCK = 1 << 16


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` words; A-Z in lower case, words joined by one space."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    last = ends[words - 1 :].tolist() or [len(joined)]
    hash64 = xxhash.xxh64_intdigest
    return np.fromiter((hash64(joined[a:b], HASH_SEED) for a, b in zip(begins.tolist(), last)), np.uint64, len(last))


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash as a signed integer: a bit is 1 if set in over half of the shingle hashes."""
    hashes = shingle_hashes(text, words)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNT_BLOCK):
        block = hashes[i : i + COUNT_BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``bits`` (the fingerprint as a long) of every document."""
    return map_texts(docs, lambda texts: [[fingerprint(t, words) for t in texts]], "bits bigint", text_col, (id_col,))


def segment_counts(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments of a fingerprint, each written in unary.

    Unary digits make counts comparable in one step: the number of differing digits of two
    results is the Manhattan distance of their count vectors, which never exceeds the number
    of differing bits of the fingerprints.
    """
    low, high = F.lit(0x5555555555555555), F.lit(-0x5555555555555556)
    either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(low)
    both = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(high)
    return either.bitwiseOR(both)


def grid(count: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks that each select the segments whose counts name a grid cell.

    The segments fall into ``n`` groups. Vectors at a distance of at most ``max_bits`` agree on
    all but ``max_bits`` groups, so they share a cell under one of the masks. More groups mean
    more, but emptier cells: ``n`` is what costs least for ``count`` fingerprints, taking a
    comparison as a twentieth of the cost of a row. The links found are the same for every ``n``.
    """
    def cost(n: int) -> float:
        agreeing = 32 * (n - max_bits) / n
        return math.comb(n, max_bits) * (1 + count * 0.375**agreeing / 20)

    n = min(range(max_bits + 1, max_bits + 7), key=cost)
    groups = [sum(0b11 << 2 * s for s in range(g * 32 // n, (g + 1) * 32 // n)) for g in range(n)]
    masks = [sum(chosen) for chosen in itertools.combinations(groups, n - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct_bits: DataFrame, stages: Stages, max_bits: int = MAX_BITS) -> DataFrame:
    """``node`` and ``root`` of the components of fingerprints that differ in ``max_bits`` bits at most.

    ``distinct_bits`` has one column ``bits`` without repeats. A large group of similar
    fingerprints would make pairs by the square of its size, so the work has two steps. First
    each cell links its members to its smallest one alone. Cells that then lie within one
    component have nothing left to find; only the others are joined with themselves, and only
    for links between different components.
    """
    masks = grid(distinct_bits.count(), max_bits)
    cells = F.posexplode(F.array(*[segment_counts(F.col("bits")).bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "cell")
    close = lambda a, b: (
        F.bit_count(segment_counts(F.col(a)).bitwiseXOR(segment_counts(F.col(b)))) <= max_bits
    ) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits)

    placed = distinct_bits.select("bits", cells)
    centres = placed.groupBy("mask", "cell").agg(F.min("bits").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = placed.join(centres, ["mask", "cell"]).where((F.col("bits") != F.col("centre")) & close("bits", "centre"))
    near = connected_components(stars.select("bits", "centre"), stages)

    label = F.coalesce("root", "bits")
    placed = distinct_bits.join(near, F.col("bits") == F.col("node"), "left").select("bits", label.alias("label"), cells)
    mixed = placed.groupBy("mask", "cell").agg(F.min("label").alias("_a"), F.max("label").alias("_b")).where("_a < _b")
    left = placed.join(mixed.select("mask", "cell"), ["mask", "cell"])
    right = left.select("mask", "cell", F.col("bits").alias("other"), F.col("label").alias("other_label"))
    rest = left.join(right, ["mask", "cell"]).where((F.col("label") < F.col("other_label")) & close("bits", "other"))
    links = near.union(rest.select("other_label", "label"))
    linked = connected_components(links, stages)
    stages.drop(near)
    return linked


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that is reachable over fingerprints differing in
    ``max_bits`` bits at most, the document itself included. Texts that are null, empty or
    blank have the fingerprint 0 and are linked like others. Rows with a null id keep their
    fingerprint and never name a group; if all ids of a group are null, so is its name.
    Documents of equal fingerprints are one node of the graph, however many there are.
    """
    stages = Stages(docs.sparkSession)
    marked = stages.put(fingerprints(docs, words, text_col, id_col).withColumnRenamed(id_col, "_id"))
    first = marked.groupBy("bits").agg(F.min("_id").alias("_first"))
    linked = linked_fingerprints(first.select("bits"), stages, max_bits)
    rooted = first.join(linked, F.col("bits") == F.col("node"), "left").select("bits", "_first", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(named, "bits").select(F.col("_id").alias(id_col), digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest ``doc_id``; rows without one come last.

    Every row counts by itself, so those that share a ``doc_id`` but not a text stay, and of rows that repeat
    both, one does. The rows are stored first, which gives each a number that doesn't change.
    """
    stages = Stages(docs.sparkSession)
    rows = stages.put(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    texts = rows.select("number", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    marked = stages.put(map_texts(texts, lambda t: [[fingerprint(x, words) for x in t]], "bits bigint", keep=("number", "doc_id")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    first = marked.groupBy("bits").agg(F.min(order).alias("first"))
    linked = linked_fingerprints(first.select("bits"), stages, max_bits)
    rooted = first.join(linked, F.col("bits") == F.col("node"), "left").select("first", F.coalesce("root", "bits").alias("root"))
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")

"""Removal of lines that many documents share, with an index that documents can enter and leave."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormnest.llm.cuckoo import CuckooFilter
from stormnest.llm.texts import map_texts, packed

MIN_LENGTH = 40
MIN_DOCS = 5
#: Repeated lines per shard of the filter that are aimed at, about 0.5 MB of filter.
SHARD_LINES = 200_000
#: Tasks among which the occurrences of one shard's lines are spread.
SPREAD = 16

HOLDERS = "_id bigint, line binary"


class LineIndex(NamedTuple):
    """``holders``: one row for each document and distinct line of it (``_id``, ``line``).
    ``filters``: per shard, a cuckoo filter of the lines with enough holders (``shard``, ``filter``).
    ``shards``: their number."""

    holders: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int


def line_key(line: bytes, min_length: int = MIN_LENGTH) -> bytes | None:
    """16-byte digest of a line without outer white space and with A-Z in lower case; None if it is short."""
    line = line.strip(b" \t\n\r\x0b\x0c").lower()
    if len(line) < min_length or len(line) < 4 * min_length and len(line.decode("utf-8", "surrogatepass")) < min_length:
        return None
    return xxhash.xxh3_128_digest(line)


def _lines(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split(b"\n")


def line_holders(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``_id`` and ``line`` (digest) of every distinct long line of every document."""

    def keys(texts: list[str]) -> list:
        return [pa.array([list({k for x in _lines(t) if (k := line_key(x, min_length))}) for t in texts], pa.list_(pa.binary()))]

    found = map_texts(docs.select(F.col("doc_id").alias("_id"), "text"), keys, "lines array<binary>", keep=("_id",))
    return found.select("_id", F.explode("lines").alias("line"))


def reference_counts(holders: DataFrame) -> DataFrame:
    """How many documents hold each line, and the largest id among them."""
    return holders.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("_id").alias("last_id"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")


def _filter_key():
    return F.xxhash64("line", F.lit(1)).alias("key")


def build_index(holders: DataFrame, min_docs: int = MIN_DOCS, shard_lines: int = SHARD_LINES) -> LineIndex:
    """Index of the given holders; each shard's filter is built from the exact counts."""
    common = reference_counts(holders).where(F.col("n_docs") >= min_docs)
    shards = 1 + common.count() // shard_lines

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": rows.shard[:1], "filter": [CuckooFilter.build(rows.key.to_numpy()).to_bytes()]})

    filters = common.select(_shard(shards), _filter_key()).groupBy("shard").applyInPandas(build, "shard int, filter binary")
    return LineIndex(holders, filters, shards, min_docs)


def _changed(index: LineIndex, before: DataFrame, after: DataFrame, lines: DataFrame) -> LineIndex:
    """The index with ``after`` as holders; only ``lines`` may have changed, and only those that crossed the limit enter or leave a filter."""
    enough = lambda holders, name: holders.join(lines, "line", "left_semi").groupBy("line").agg((F.count("*") >= index.min_docs).alias(name))
    crossed = (
        lines.join(enough(before, "was"), "line", "left").join(enough(after, "now"), "line", "left")
        .select(_shard(index.shards), _filter_key(), F.coalesce("was", F.lit(False)).alias("was"), F.coalesce("now", F.lit(False)).alias("now"))
        .where("was != now")
    )

    def update(old: pd.DataFrame, change: pd.DataFrame) -> pd.DataFrame:
        shard = (old if len(old) else change).shard.iloc[0]
        held = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter.build(np.zeros(0, np.int64))
        held.remove(change.key[change.was].to_numpy())
        full = not held.insert(change.key[change.now].to_numpy())
        return pd.DataFrame({"shard": [shard], "filter": [None if full else held.to_bytes()]})

    filters = index.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(update, "shard int, filter binary")
    if filters.where("filter is null").isEmpty():
        return index._replace(holders=after, filters=filters)
    return build_index(after, index.min_docs)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after ``docs`` came in; their ids must be new to it."""
    new = line_holders(docs)
    return _changed(index, index.holders, index.holders.union(new), new.select("line").distinct())


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index after the documents in the column ``_id`` of ``ids`` went; as if they had never come."""
    gone = index.holders.join(ids, "_id", "left_semi").select("line").distinct()
    return _changed(index, index.holders, index.holders.join(ids, "_id", "left_anti"), gone)


def maybe_repeated(holders: DataFrame, index: LineIndex) -> DataFrame:
    """Those rows of ``holders`` whose line passes its shard's filter: all repeated lines and few others.

    Every task reads a shard's filter first and then streams lines past it. The lines of a shard
    are spread by document, so a line that a third of all documents hold still meets many tasks.
    """
    spread = F.pmod(F.xxhash64("_id"), F.lit(SPREAD)).cast("int").alias("part")
    lines = holders.select(_shard(index.shards), spread, F.lit(None).cast("binary").alias("filter"), _filter_key(), "_id", "line")
    copies = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    filters = index.filters.select("shard", copies, "filter", *[F.lit(None).cast(t).alias(n) for n, t in (("key", "bigint"), ("_id", "bigint"), ("line", "binary"))])
    routed = filters.union(lines).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("filter").isNull())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: dict[int, CuckooFilter] = {}
        for batch in batches:
            shard, stored = batch.column(0).to_numpy(), batch.column(2)
            passed = np.zeros(len(shard), bool)
            begins = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]] | stored.is_valid().to_numpy(zero_copy_only=False))
            for a, b in zip(begins, [*begins[1:], len(shard)]):
                if stored[a].is_valid:
                    current = {shard[a]: CuckooFilter.from_bytes(stored[a].as_py())}
                    a += 1
                if a < b and shard[a] in current:
                    passed[a:b] = current[shard[a]].contains(batch.column(3).slice(a, b - a).to_numpy())
            yield batch.select(["_id", "line"]).filter(pa.array(passed))

    return routed.mapInArrow(probe, HOLDERS)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_length: int = MIN_LENGTH, index: LineIndex | None = None
) -> DataFrame:
    """``docs`` without the lines that many documents share.

    Lines are compared without outer white space and with A-Z in lower case. One of at least
    ``min_length`` characters that at least ``min_docs`` documents hold goes from all of them but
    the one with the largest ``doc_id``. The columns ``n_lines`` (before) and ``n_dropped`` are
    added, or replaced if ``docs`` has them. A null or empty text is one empty line and comes back empty. A repeated ``doc_id``
    counts as often as it comes; rows with a null id are counted but keep their lines.

    ``index`` is the index of an earlier state of the corpus that already holds ``docs``; without
    it, one is built from ``docs``.
    """
    holders = line_holders(docs, min_length)
    index = index or build_index(holders, min_docs)
    common = reference_counts(index.holders).where(F.col("n_docs") >= index.min_docs)
    suspects = maybe_repeated(holders.where("_id is not null"), index)
    dropped = suspects.join(common, "line").where("_id != last_id").groupBy("_id").agg(F.collect_set("line").alias("_dropped"))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, dropped):
            lines = _lines(text)
            gone = set(gone) if gone is not None else ()
            kept = [x for x in lines if line_key(x, min_length) not in gone] if gone else lines
            rows.append((b"\n".join(kept).decode("utf-8", "surrogatepass") if gone else text, len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = packed(docs).join(dropped, F.col("row.doc_id") == F.col("_id"), "left")
    cut = joined.select("row", without(F.coalesce("row.text", F.lit("")), "_dropped").alias("cut"))
    others = [F.col("cut.text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cut.select(*others, "cut.n_lines", "cut.n_dropped")

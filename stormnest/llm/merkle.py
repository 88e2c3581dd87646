"""A Merkle manifest of a data set: one digest for all rows, and a short proof for each of them.

Rows are the leaves. Each node of a tree is labelled with the interval of leaf ranks that it covers,
``lo`` to ``hi``, end exclusive. A node's parent is the one of the next level whose interval
contains its own, and what is left of that interval belongs to its siblings. A few levels at a
time are kept as one block, so large trees need few joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormnest.session import Stages

FANOUT = 8
#: Levels in one block.
HEIGHT = 3


def digest(*values: Column) -> Column:
    """SHA-256 of some values of a row, as hexadecimal digits.

    Each value goes in as its length in bytes, a colon and its text, or as ``-`` if it is null, so different
    rows can't look alike.
    """
    written = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(w), F.lit(":"), w), F.lit("-")) for w in written]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on the way to the root, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _ranked(rows: DataFrame, stages: Stages) -> DataFrame:
    """``rows`` with their rank ``lo`` in the order of ``place`` within ``tree``, and the tree's size ``n``.

    Rows are dealt out by ranges of their order, so a tree that holds most rows is spread over many
    tasks. Only the row counts of the ranges are summed up.
    """
    order = ["tree", "place", "digest"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.monotonically_increasing_id()  # the partition in the upper bits, the row within it in the lower 33
    placed = stages.put(dealt.select("*", number.alias("number"), F.shiftright(number, 33).alias("part")))
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n"))
    lo = F.col("number") + F.col("shift")
    return placed.join(parts, ["tree", "part"]).select("tree", "n", lo.alias("lo"), (lo + 1).alias("hi"), "digest", "row")


def _blocks(nodes: DataFrame, stages: Stages, fanout: int) -> list[DataFrame]:
    """The trees from the leaves up, some levels at a time.

    A block covers ``fanout ** HEIGHT`` neighbours, its ``members``. ``levels`` has their digests, then those that they are
    hashed into, and so on. The last digest of each block is a member of the next round's, until every tree is
    down to one block, whose last digest is the tree's top.
    """

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / fanout).cast("int"))
        return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * fanout + 1, F.lit(fanout)), ""), 256))

    in_order = lambda a, b: F.signum(a["lo"] - b["lo"]).cast("int")
    rounds, covered, largest = [], 1, 1
    while not rounds or largest > covered:
        label = F.struct(*[c for c in nodes.columns if c not in ("tree", "n")])
        bucket = F.floor(F.col("lo") / (covered * fanout**HEIGHT)).alias("bucket")
        members = F.array_sort(F.collect_list(label), in_order).alias("members")
        blocks = nodes.groupBy("tree", "n", bucket).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), members).drop("bucket")
        above = F.filter(F.array(*[F.lit(covered * fanout**i) for i in range(HEIGHT)]), lambda width: width < F.col("n"))
        start = F.array("members.digest").cast("array<array<string>>")
        levels = F.aggregate(above, start, lambda known, _: F.concat(known, F.array(parents(F.element_at(known, -1)))))
        rounds.append(stages.put(blocks.withColumn("levels", levels)))
        covered *= fanout**HEIGHT
        largest = largest if len(rounds) > 1 else rounds[0].agg(F.max("n")).first()[0] or 0
        nodes = rounds[-1].where(F.col("n") > covered).select("tree", "n", "lo", "hi", F.element_at("levels", -1)[0].alias("digest"))
    return rounds


def _siblings(levels: Column, member: Column, fanout: int) -> Column:
    """For each level of a block, what the parent of the member's ancestor covers besides that ancestor."""

    def step(level: Column, height: Column) -> Column:
        own = F.floor(member / F.pow(F.lit(fanout), height)).cast("int")
        first = own - own % fanout
        joined = lambda start, count: F.array_join(F.slice(level, start + 1, count), "")
        return F.struct(joined(first, own - first).alias("before"), joined(own + 1, first + fanout - 1 - own).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _proved(leaves: DataFrame, stages: Stages, fanout: int, onward=None) -> DataFrame:
    """``row`` of every leaf with ``top`` (its tree's last node), ``root`` and ``path``; ``onward`` continues paths from the tops."""
    rounds = _blocks(_ranked(leaves, stages), stages, fanout)
    is_last = lambda number: F.col("n") <= fanout ** (HEIGHT * (number + 1))
    tops = [r.where(is_last(i)).select("tree", F.element_at("levels", -1)[0].alias("top")) for i, r in enumerate(rounds)]
    ends = reduce(DataFrame.union, tops)
    none = F.array().cast("array<struct<before: string, after: string>>")
    ends = onward(ends) if onward else ends.select("tree", "top", F.col("top").alias("root"), none.alias("path"))

    known = None
    for number, blocks in reversed(list(enumerate(rounds))):
        columns = ["tree", "lo", "hi", "members", "levels", "top", "root", "path"]
        placed = blocks.where(is_last(number)).join(ends, "tree").select(columns)
        if known is not None:
            bucket = F.floor(F.col("lo") / fanout ** (HEIGHT * (number + 1)))
            upper = known.select("tree", bucket.alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"), "top", "root", "path")
            inside = blocks.where(~is_last(number)).withColumn("bucket", bucket).join(upper, ["tree", "bucket"])
            placed = placed.union(inside.where("from <= lo and hi <= to").select(columns))
        proof = lambda member, i: F.struct(member.alias("member"), F.concat(_siblings(F.col("levels"), i, fanout), "path").alias("path"))
        known = placed.select("tree", "top", "root", F.inline(F.transform("members", proof))).select("tree", "member.*", "top", "root", "path")
    return known


def proofs(leaves: DataFrame, leaf: str = "leaf", tree: str = "lang", order: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """Proof of every row against one root.

    ``leaves`` has a digest of each row in the column ``leaf``. Rows with the same value of ``tree`` make one
    tree, ascending by ``order``; the tops of all trees, ascending by that value, make the last
    one. In each tree, every ``fanout`` nodes in a row are hashed into one until one is left.

    Returns one row per row of ``leaves`` with all its columns, and ``subroot`` (the top of its tree),
    ``root`` and ``path``: for each level, the joined digests of the siblings before and after the node.
    ``fold`` turns a digest and a path into a root. Nulls come first in both orders. Rows that
    repeat an ``order`` follow their digests, so equal tables have equal roots. A single row
    is its own root and has an empty path. Columns of ``leaves`` that are called like the new ones are left out.
    """
    stages = Stages(leaves.sparkSession)
    column = lambda name: F.col(f"`{name}`")
    made = ("subroot", "root", "path")
    kept = [c for c in leaves.columns if c not in made]
    rows = leaves.select(
        F.struct(column(tree)).alias("tree"), F.struct(column(order)).alias("place"), column(leaf).alias("digest"), F.struct(*map(column, kept)).alias("row")
    )

    def to_root(tops: DataFrame) -> DataFrame:
        nodes = tops.select(F.struct(F.lit(0)).alias("tree"), F.struct("tree").alias("place"), F.col("top").alias("digest"), F.struct("tree").alias("row"))
        found = _proved(nodes, stages, fanout)
        return stages.put(found.select("row.tree", F.col("digest").alias("top"), "root", "path"))

    found = _proved(rows, stages, fanout, to_root)
    return found.select(*[F.col(f"row.`{c}`") for c in kept], F.col("top").alias("subroot"), "root", "path")

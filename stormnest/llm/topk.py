"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and in a block of queries.
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 2048
#: Queries whose score arrays are filled together.
QUERY_TILE = 64

FOUND = "query_id bigint, vec_id bigint, score bigint"


def scaled_integers(vector: Column, scale: int = 64) -> Column:
    """floor(``scale`` * x) of every component; null for vectors that are null or hold null, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Rows of ``weights``; shorter ones have zeros at the end."""
    weights = table["weights"].combine_chunks()
    lengths = pa.compute.list_value_length(weights).to_numpy()
    made = np.zeros((len(weights), width), np.int64)
    made[np.arange(width) < lengths[:, None]] = weights.flatten().to_numpy()
    return made


def _best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of the block for each query, by term-at-a-time accumulation.

    Each vector component is a term. Its postings are the candidates in which it isn't zero. A
    query adds its weight times the posting's for one term after the other to a dense array of
    scores; the k-th largest score then splits off the result.
    """
    empty = pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
    if not len(queries) or not len(candidates):
        return empty
    width = max(pa.compute.max(pa.compute.list_value_length(t["weights"])).as_py() for t in (queries, candidates))
    order = np.argsort(candidates["vec_id"].to_numpy(), kind="stable")
    ids, query_ids = candidates["vec_id"].to_numpy()[order], queries["vec_id"].to_numpy()
    postings, weights = _matrix(candidates, width)[order].T.copy(), _matrix(queries, width)
    if width * float(np.abs(postings).max(initial=1)) * float(np.abs(weights).max(initial=1)) < 2**31:
        postings, weights = postings.astype(np.int32), weights.astype(np.int32)
    holders = [np.flatnonzero(p) for p in postings]
    parts = []
    for begin in range(0, len(weights), QUERY_TILE):
        rows = weights[begin : begin + QUERY_TILE]
        scores = np.zeros((len(rows), len(ids)), rows.dtype)
        for term, held in enumerate(holders):
            asking = np.flatnonzero(rows[:, term])
            if 2 * len(held) < len(ids):
                scores[np.ix_(asking, held)] += rows[asking, term, None] * postings[term, held]
            elif len(asking):
                scores += rows[:, term, None] * postings[term]
        for row, own in zip(scores, query_ids[begin : begin + QUERY_TILE]):
            others = np.flatnonzero(ids != own)
            mine = row[others]
            if len(mine) > k:
                limit = np.partition(mine, len(mine) - k)[len(mine) - k]
                above = np.flatnonzero(mine > limit)
                chosen = np.r_[above, np.flatnonzero(mine == limit)[: k - len(above)]]
                others, mine = others[chosen], mine[chosen]
            parts.append((np.full(len(mine), own), ids[others], mine.astype(np.int64)))
    return pa.table([np.concatenate(c) for c in zip(*parts)], names=empty.column_names)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have ``vec_id`` and ``weights`` (array of long); rows with a null in either take no
    part. Missing components at the end count as zero. A candidate with the query's own id is
    passed over. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and all candidates come back if there are at most ``k``.

    Every block of queries meets every block of candidates in a task of its own, whose memory
    the block sizes bound. Only the best of each block are shuffled and ranked again.
    """
    queries, candidates = (x.where("vec_id is not null and weights is not null").select("vec_id", "weights") for x in (queries, candidates))
    n_query, n_candidate = 1 + queries.count() // QUERY_BLOCK, 1 + candidates.count() // CANDIDATE_BLOCK
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    left = queries.select(block(n_query).alias("q"), every(n_candidate).alias("c"), "vec_id", "weights")
    right = candidates.select(every(n_query).alias("q"), block(n_candidate).alias("c"), "vec_id", "weights")
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(lambda a, b: _best_of_block(a, b, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

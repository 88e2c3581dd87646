"""Token counts of documents and what they mean for every context limit."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormnest.llm.texts import map_texts
from stormnest.session import Stages

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space are encoded by themselves; the split pattern fails on very long ones.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Histogram rows that one task sums up in order.
RUN = 4096


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a file of ranks; loaded once per Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: str, vocabulary: tiktoken.Encoding) -> int:
    """How many tokens a text has. All but the last character of a run of white space are one unit for the vocabulary."""
    total = begin = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(vocabulary.encode_ordinary(text[begin : run.start()])) + len(vocabulary._encode_single_piece(text[run.start() : end]))
        begin = end
    return total + len(vocabulary.encode_ordinary(text[begin:]))


def token_counts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; null and empty texts have none."""

    def count(texts: list[str]) -> list:
        vocabulary = encoding(ranks_path)
        return [[count_tokens(t, vocabulary) for t in texts]]

    return map_texts(docs, count, "n_tokens bigint")


def length_histogram(counts: DataFrame) -> DataFrame:
    """What a context limit of each occurring length would keep, from exact counts.

    One row per distinct ``n_tokens`` L: ``n_docs`` of that length, ``docs_within`` (length at most L),
    ``docs_longer``, ``tokens_within`` (tokens of the documents that fit whole), ``tokens_truncated``
    (tokens left if every document is cut to L), ``tokens_total`` of all documents, and
    ``quantile``, the share of documents that fit. Limits between two lengths follow from the
    lower one: ``docs_longer`` and ``tokens_within`` stay, and every longer document adds one token
    per step.

    The sums over all greater lengths are taken in runs of ``RUN`` lengths, and then over the runs,
    so no task gets the whole histogram. The histogram is stored first, so documents are encoded once.
    """
    lengths = counts.groupBy("n_tokens").agg(F.count("*").alias("n_docs")).withColumn("_run", F.floor(F.col("n_tokens") / RUN))
    lengths = Stages(counts.sparkSession).put(lengths)
    sums = lambda docs, tokens: [F.sum("n_docs").alias(docs), F.sum(F.col("n_docs") * F.col("n_tokens")).alias(tokens)]
    after = Window.orderBy(F.desc("_run")).rowsBetween(Window.unboundedPreceding, -1)
    runs = lengths.groupBy("_run").agg(*sums("_d", "_t")).select(
        "_run", F.coalesce(F.sum("_d").over(after), F.lit(0)).alias("_docs_after"), F.coalesce(F.sum("_t").over(after), F.lit(0)).alias("_tokens_after")
    )
    total = lengths.agg(*sums("_docs_total", "tokens_total"))
    longer = Window.partitionBy("_run").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = lengths.select(
        "*", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("_d"), F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0)).alias("_t")
    )
    docs_longer, tokens_longer = F.col("_d") + F.col("_docs_after"), F.col("_t") + F.col("_tokens_after")
    within = F.col("tokens_total") - tokens_longer
    return summed.join(runs, "_run").join(F.broadcast(total)).select(
        "n_tokens", "n_docs", (F.col("_docs_total") - docs_longer).alias("docs_within"), docs_longer.alias("docs_longer"),
        within.alias("tokens_within"), (within + docs_longer * F.col("n_tokens")).alias("tokens_truncated"), "tokens_total",
        ((F.col("_docs_total") - docs_longer) / F.col("_docs_total")).alias("quantile"),
    )

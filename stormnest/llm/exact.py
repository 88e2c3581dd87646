"""Exact duplicates, found by comparing lists of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormnest.session import Stages

MIN_CHUNK = 512
MAX_CHUNK = 16_384
#: A chunk may end where this lookbehind holds: between two words whose touching letters are
#: a vowel with t or n after it, and one of a, b, c. That is at one place in some hundreds.
BOUNDARY = "(?<=[aeiou][tn]\\s[abcABC])"


def chunks(text: Column, min_chunk: int = MIN_CHUNK, max_chunk: int = MAX_CHUNK) -> Column:
    """Cut a text where its own content says so.

    Each chunk has ``min_chunk`` characters or more and ends at the next boundary, or after
    ``max_chunk`` characters where none comes; the last one is what remains. An edit changes the
    chunks around it and the ones behind the next shared boundary stay as they were.
    """
    pattern = f"(?s).{{{min_chunk},{max_chunk}}}?{BOUNDARY}|.{{1,{max_chunk}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_identifier(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def ambiguous_identifiers(texts: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk of the column ``_text``, by comparing the chunks themselves.

    Repeated chunks are merged before and while they are shuffled, so each distinct chunk
    moves about once, however many documents hold it.
    """
    chunk = texts.select(F.explode(chunks(F.col("_text"))).alias("chunk"))
    distinct = chunk.select(chunk_identifier(F.col("chunk")).alias("identifier"), "chunk").distinct()
    return distinct.groupBy("identifier").count().where("count > 1").select("identifier")


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Which documents have identical texts, and which one of each group stays.

    Returns one row per row of ``docs``: ``id_col``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Null counts as the empty text. Rows that repeat
    an id with the same text are all marked alike. In a group without any id, nothing is kept.

    Texts are equal exactly if their ordered lists of chunk identifiers are. The identifiers are
    checked first: if two different chunks ever shared one, the job would stop instead of merging
    different texts. The lists are stored once; only they, never whole texts, are grouped and joined.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    if not ambiguous_identifiers(texts).isEmpty():
        raise ValueError("two different chunks share an identifier")
    recipe = F.transform(chunks(F.col("_text")), chunk_identifier)
    lists = Stages(docs.sparkSession).put(texts.select("_id", F.sha2("_text", 256).alias("text_sha256"), recipe.alias("recipe")))
    groups = lists.groupBy("recipe").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
    kept = F.coalesce(F.col("_id") == F.col("keep_id"), F.lit(False))
    return lists.join(groups, "recipe").select(
        F.col("_id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )

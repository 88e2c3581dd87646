"""Shared helpers of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts go to Python in groups of about this many characters, so that memory in a
#: task depends on the longest single text and not on how many rows a batch holds.
GROUP_CHARS = 4_000_000


def grouped(texts: list[str], limit: int = GROUP_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` with at most ``limit`` characters each, or one longer text."""
    begin = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


def packed(docs: DataFrame) -> DataFrame:
    """All columns within one struct ``row``, so that columns which join them can have any name."""
    return docs.select(F.struct("*").alias("row"))


def map_texts(
    docs: DataFrame,
    function: Callable[[list[str]], list],
    schema: str,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """``keep`` columns of every row plus what ``function`` makes of its text.

    ``function`` gets a list of texts (null is passed as the empty text) and returns one
    list or Arrow array per column of ``schema``. Rows stay in their partition; nothing is
    shuffled and only the named columns leave the JVM.
    """
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    result = StructType(chosen.schema.fields[:-1] + StructType.fromDDL(schema).fields)
    names = result.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for part in grouped(texts):
                made = function(texts[part])
                kept = [batch.column(i).slice(part.start, part.stop - part.start) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, *map(_array, made)], names=names)

    return chosen.mapInArrow(run, result)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)

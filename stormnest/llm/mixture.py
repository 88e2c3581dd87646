"""Mixing sources to target weights by repeating and leaving out documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormnest.llm.texts import packed
from stormnest.session import Stages, small_lookup

SEED = 17


def uniform(*columns: Column | str, seed: int = SEED) -> Column:
    """A number in (0, 1) that depends on the columns' values and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(rates: pd.Series) -> pd.Series:
    """P(X <= k) of a Poisson distribution for k = 0, 1, ... until it is 1 but for rounding."""

    def steps(rate: float) -> np.ndarray:
        if not rate > 0:
            return np.ones(1)
        k = np.arange(int(rate + 12 * np.sqrt(rate) + 40))
        logs = k * np.log(rate) - rate - np.concatenate(([0.0], np.cumsum(np.log(k[1:]))))
        return np.minimum(np.cumsum(np.exp(logs)), 1.0)

    return rates.map(steps)


def tempered_weights(sizes: DataFrame, temperature: float = 0.5) -> DataFrame:
    """Target weights that lift small sources: each source's share to the power ``temperature``."""
    return sizes.select("_source", F.pow("size", F.lit(temperature)).alias("weight"))


def source_sizes(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Characters per source, over all documents."""
    return docs.groupBy(F.col(f"`{source_col}`").alias("_source")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """``_source`` and ``rate``: how often each source's documents are to come on average.

    With these rates the sources' expected shares of all characters are in proportion to
    ``weights``, and the mix has ``growth`` times the characters of the corpus. A source without
    a weight, or with a null one, gets the rate 0; so does one without characters.
    """
    targets = weights.select(F.col("_source").alias("_target"), "weight")
    joined = sizes.join(targets, F.col("_source").eqNullSafe(F.col("_target")), "left").select("_source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = joined.agg(F.sum("size").alias("_size"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("_weight"))
    share = F.col("weight") / F.col("_weight") * F.col("_size") * growth
    return joined.join(F.broadcast(totals)).select("_source", F.coalesce(F.when(F.col("size") > 0, share / F.col("size")), F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, growth: float = 1.0, seed: int = SEED, source_col: str = "source"
) -> DataFrame:
    """The documents, repeated so that sources reach their target weights, in random order.

    ``weights`` has ``_source`` and ``weight``; by default, square roots of the sources' sizes. A
    document comes k times, where k is the Poisson quantile of a number hashed from its id, text
    and ``seed``: the same input gives the same mix, and documents can be added without changing
    the fate of others at equal rates. The column ``copy`` numbers the copies from 1 and replaces one of that name. Null is a
    source like any other. Rows that repeat an id and text share their fate.

    The order comes from a hash too: every copy goes to a random partition and is sorted by a
    random number there, so a source that holds a third of all rows is spread like any other.
    """
    stages = Stages(docs.sparkSession)
    sizes = stages.put(source_sizes(docs, source_col))
    rates = repetition_rates(sizes, tempered_weights(sizes) if weights is None else weights, growth)
    steps = small_lookup(stages.put(rates.select("_source", poisson_steps("rate").alias("_steps"))))
    drawn = packed(docs.drop("copy")).join(steps, F.col(f"row.`{source_col}`").eqNullSafe(F.col("_source")), "left")
    place = uniform("row.doc_id", "row.text", seed=seed)
    times = F.size(F.filter("_steps", lambda p: p < place))
    copies = drawn.select("row", F.explode(F.sequence(F.lit(0), times)).alias("copy")).where("copy > 0")
    order = F.xxhash64("row.doc_id", "copy", F.lit(seed + 1))
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", "copy")

"""From a table of raw documents to tokenized training data, in five stored stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormnest.llm import lines, mixture, pieces, simhash, toxicity
from stormnest.llm.jobs import PIECES_FILE, TOXIC_FROM
from stormnest.session import Stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on all labelled ones, doesn't take for toxic.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    names = [f"_{i}" for i in range(len(docs.columns))]  # so that none is called like the score
    scored = toxicity.score(docs.toDF(*names), model, names[docs.columns.index("text")], tuple(names))
    return scored.where(F.col("score") < TOXIC_FROM).select(names).toDF(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long lines that many of them share; ``n_chars`` follows the new text."""
    kept = lines.drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mixture.mix_sources(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the pieces of one sampled segmentation."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``; each is stored before the next one reads it."""
    stages = Stages(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        following = stages.put(stage(spark, docs, sf_dir))
        if number:
            stages.drop(docs)
        docs = following
    return docs

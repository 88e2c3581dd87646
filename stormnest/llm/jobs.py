"""Each operator applied to the whole tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormnest.llm import exact, language, lengths, lines, mixture, packing, pieces, pii, simhash, topk, toxicity


#: From this score on, a document counts as toxic.
TOXIC_FROM = 0.3
PIECES_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _split(parts: int, held_out: int):
    """True for documents that models never learn from."""
    return (F.crc32(F.col("doc_id").cast("string")) % parts == held_out).alias("held_out")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each that stays."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after dropping those that many documents share, with a digest of what stays."""
    kept = lines.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest integer inner product."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.scaled_integers(F.col("embedding")).alias("weights"))
    return topk.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed so that each source weighs the square root of its size."""
    return mixture.mix_sources(_table(spark, data_dir, "documents"))


def run_token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact histogram of encoded lengths with totals for every context limit."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], lengths.RANKS_FILE)
    return lengths.length_histogram(lengths.token_counts(_table(spark, data_dir, "documents"), ranks))


def run_piece_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, decoded again and compared with the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    spelled = pieces.decode(pieces.encode(docs, model), model)
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return spelled.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), lossless.alias("lossless"))


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    pieces_of = packing.token_pieces(_table(spark, data_dir, "documents"), vocabulary)
    return packing.pack(pieces_of.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document by a model of two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", _split(3, 1))
    found = language.identify(docs.select("doc_id", "text"), language.train(docs.where("not held_out")))
    return found.select("doc_id", _split(3, 1), "lang_pred", "score", "languages")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model of three quarters of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~_split(4, 2))))
    return scored.select("doc_id", _split(4, 2), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    fixed = ("email", "ip", "card", "phone")
    found = pii.personal_data(_table(spark, data_dir, "documents"))
    counts = [F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in (*fixed, "secret")]
    return found.select(
        "doc_id", *counts[:4], F.sha2(pii.span_list(fixed), 256).alias("base_sha256"), pii.span_list((*fixed, "secret")).alias("spans"), counts[4]
    )

"""Languages of documents that may mix several."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormnest.llm.texts import map_texts

BUCKETS = 1 << 16
UNKNOWN = "und"
EM_STEPS = 8
LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """``logs[b, k]``: log probability of n-gram bucket b in language k."""

    languages: list[str]
    logs: np.ndarray


def ngrams(text: str) -> np.ndarray:
    """Hash bucket of the three characters from each place on, in lower case, with a space at both ends."""
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def train(docs: DataFrame, smoothing: float = 0.2) -> LanguageModel:
    """N-gram frequencies of each value of ``lang``, from all rows where it isn't null.

    Tasks count whole batches; what is shuffled and collected is one number per language and
    n-gram bucket, however many documents there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                held = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                held += np.bincount(ngrams(text), minlength=BUCKETS)
        for lang, held in sums.items():
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(held[at])], names=["lang", "bucket", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    languages = sorted(rows.lang.unique())
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[rows.bucket.to_numpy(int), np.searchsorted(languages, rows.lang.to_numpy())] += rows.n.to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def _mixtures(likelihood: np.ndarray, begins: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of every document's proportions; also the log likelihood they reach.

    Rows are languages; columns are words in ``likelihood`` and documents in ``shares``.
    """
    counts = np.diff([*begins, likelihood.shape[1]])
    for _ in range(steps):
        parts = likelihood * np.repeat(shares, counts, axis=1)
        parts /= parts.sum(0)
        shares = np.add.reduceat(parts, begins, axis=1) / counts
    reached = np.log((likelihood * np.repeat(shares, counts, axis=1)).sum(0))
    return shares, np.add.reduceat(reached, begins)


def _word_scores(text: str, model: LanguageModel) -> np.ndarray:
    """Log likelihood of each word in each language: the sum over the n-grams that begin in it."""
    found = ngrams(text)
    spaces = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32) == 32
    words = np.flatnonzero(spaces[:-1] & ~spaces[1:])
    return np.add.reduceat(model.logs[found], words[words < len(found)], axis=0)


def proportions(texts: list[str], model: LanguageModel, steps: int = EM_STEPS) -> np.ndarray:
    """Share of each language (columns) in every text (rows); the texts must have a letter.

    A word's likelihood in a language comes from its n-grams. The shares are estimated for the
    one, two, ... most present languages, and the set with the best log likelihood less half
    the log of the number of words for each further language is chosen.
    """
    scores = [_word_scores(t, model) for t in texts]
    words = np.array([len(x) for x in scores])
    begins = np.cumsum(words) - words
    likelihood = np.concatenate(scores).T
    likelihood = np.exp(np.maximum(likelihood - likelihood.max(0), -30))
    k = len(likelihood)
    every, _ = _mixtures(likelihood, begins, np.full((k, len(texts)), 1 / k, np.float32), steps)
    rank = np.argsort(np.argsort(-every, axis=0, kind="stable"), axis=0)
    best, chosen = np.full(len(texts), -np.inf), every
    for size in range(1, k + 1):
        penalty = 0.5 * np.log(words + 1) * (size - 1)
        if (best >= -penalty).all():  # not even a perfect fit would win
            break
        start = np.where(rank < size, every + np.float32(1e-3), np.float32(0))
        shares, reached = _mixtures(likelihood, begins, start / start.sum(0), steps if size > 1 else 0)
        reached = reached - penalty
        chosen = np.where(reached > best, shares, chosen)
        best = np.maximum(reached, best)
    return chosen.T


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language of every text, and all languages it mixes.

    Returns ``doc_id``, ``lang_pred`` (the language with the largest share), ``score`` (that share) and
    ``languages`` (those chosen, largest share first). Null texts and those without a letter are
    ``und`` with the score 0, as is every text if the model knows no language.
    """

    def predict(texts: list[str]) -> list:
        readable = [i for i, t in enumerate(texts) if model.languages and LETTER.search(t)]
        predicted, score, languages = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
        if readable:
            for i, shares in zip(readable, proportions([texts[i] for i in readable], model)):
                order = [k for k in np.argsort(-shares, kind="stable") if shares[k] > 0]
                predicted[i], score[i] = model.languages[order[0]], min(1.0, float(shares[order[0]]))
                languages[i] = [model.languages[k] for k in order]
        return [pa.array(predicted, pa.string()), score, pa.array(languages, pa.list_(pa.string()))]

    return map_texts(docs, predict, "lang_pred string, score double, languages array<string>")

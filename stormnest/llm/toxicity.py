"""Toxicity of documents, from a lexicon that is learned from labelled ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormnest.llm.lexicon import FuzzyLexicon, bare
from stormnest.llm.texts import map_texts
from stormnest.session import Stages

#: Labelled documents that the lexicon and the classifier learn from; more add nothing to either.
SAMPLE_ROWS = 40_000
#: Shorter words count as a whole, since too many others begin with them.
STEM_LENGTHS = range(4, 11)
#: Words on each side of a term that tell a quotation from abuse.
WINDOW = 6
QUOTES = frozenset("\"'«»„“”‘’`")
#: English, German, French and Spanish words that report what someone else said.
REPORTING = frozenset(
    "said says wrote called quote quoted quoting sagte sagt schrieb nannte zitat dit disait écrit appelé cite dijo dice escribió llamó cita".split()
)


class ToxicityModel(NamedTuple):
    """``stems``: log odds by word stem or short word. ``weights``: of the features, the constant first."""

    stems: dict[str, float]
    weights: np.ndarray
    means: np.ndarray
    scales: np.ndarray


def _quoted(words: list[str], at: int) -> bool:
    """Whether the word at a place is likely cited: marks open before and close after it, or a reporting word is near."""
    before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
    if any(w.strip(",.:;") in REPORTING for w in before):
        return True
    opened = words[at][0] in QUOTES or any(w[0] in QUOTES and w[-1] not in QUOTES for w in before)
    closed = any(c in QUOTES for c in words[at][-2:]) or any(c in QUOTES for w in after for c in w[-2:])
    return opened and closed


def features(text: str, lexicon: FuzzyLexicon, stems: dict[str, float]) -> list[float]:
    """What the lexicon finds in the whole text, with terms in a quotation kept apart."""
    words = text.lower().split()
    found = list(map(lexicon.match, words))
    exact = fuzzy = quoted = close = 0.0
    last = -WINDOW - 1
    hits = [i for i, m in enumerate(found) if m] if any(found) else []
    for i in hits:
        weight = stems[found[i].stem]
        if _quoted(words, i):
            quoted += weight
            continue
        if found[i].edits:
            fuzzy += weight
        else:
            exact += weight
            close += weight * (i - last <= WINDOW)
        last = i
    length = np.log(len(words) + 10.0) if hits else 0.0  # longer texts hold more terms by chance
    return [np.log1p(exact), np.log1p(fuzzy), np.log1p(quoted), np.log1p(close), np.log1p(100 * exact / (len(words) + 50)), length]


def _stem_counts(docs: DataFrame) -> DataFrame:
    """For each word stem, how many toxic and how many other documents have a word that begins with it.

    Words that are too short for a stem are counted as they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(map(bare, text.lower().split()))
                held[toxic].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
                held[toxic].update({w for w in words if 0 < len(w) < STEM_LENGTHS[0]})
        stems = list(held[1])  # a stem of no toxic document is never chosen
        rows = [stems, [held[1][s] for s in stems], [held[0][s] for s in stems]]
        yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, (pa.string(), pa.int64(), pa.int64()))], names=["stem", "toxic", "other"])

    return docs.select("text", "toxic").mapInArrow(count, "stem string, toxic bigint, other bigint").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )


def learn_stems(docs: DataFrame) -> dict[str, float]:
    """Log odds of the stems that tell toxic documents from others with certainty.

    A stem is kept if its log odds are over 1.5 and the root of its likelihood ratio statistic is
    over 4.3, which chance reaches about once in 100,000 stems. One that begins with another kept stem
    must say more than that one. All that pass are kept; the size of ``docs`` bounds their number.
    """
    n_toxic, n_all = docs.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    a, b, rest_a = F.col("toxic"), F.col("other"), F.lit(n_toxic) - F.col("toxic")
    rest_b = F.lit(n_all - n_toxic) - b
    odds = F.log((a + 0.5) * (rest_b + 0.5) / ((rest_a + 0.5) * (b + 0.5)))
    part = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * n_all / (row * column))).otherwise(0.0)
    ratio = part(a, a + b, F.lit(n_toxic)) + part(b, a + b, F.lit(n_all - n_toxic)) + part(rest_a, rest_a + rest_b, F.lit(n_toxic)) + part(rest_b, rest_a + rest_b, F.lit(n_all - n_toxic))
    counted = _stem_counts(docs).where("toxic >= 3")
    best = counted.select("stem", odds.alias("odds"), F.sqrt(2 * ratio).alias("certainty")).where("odds > 1.5 and certainty > 4.3")
    return {r.stem: r.odds for r in _telling(Stages(docs.sparkSession).put(best.select("stem", "odds"))).orderBy(F.length("stem"), "stem").collect()}


def _telling(stems: DataFrame) -> DataFrame:
    """Those of ``stems`` whose log odds are more than 0.3 over those of every kept stem that they begin with."""
    size = F.length("stem")
    lengths = F.sequence(F.least(size, F.lit(STEM_LENGTHS[0])), size)
    begins = stems.select("stem", "odds", F.explode(F.transform(lengths, lambda n: F.col("stem").substr(F.lit(1), n))).alias("begin"))
    shorter = stems.select(F.col("stem").alias("begin"), F.col("odds").alias("said")).join(begins, "begin").where("begin != stem")
    chains = shorter.groupBy("stem").agg(F.array_sort(F.collect_list(F.struct(F.length("begin").alias("n"), "said"))).alias("chain"))
    most = F.aggregate("chain", F.lit(float("-inf")), lambda top, x: F.when(x["said"] > top + 0.3, x["said"]).otherwise(top))
    return stems.join(chains, "stem", "left").where(F.col("chain").isNull() | (F.col("odds") > most + 0.3)).select("stem", "odds")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights (constant first), means and scales of a logistic regression, by Newton's method."""
    means, scales = x.mean(0), x.std(0) + 1e-6
    z = np.c_[np.ones(len(x)), (x - means) / scales]
    ridge = np.diag([1e-3, *[penalty] * x.shape[1]])
    weights = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = z.T @ (y - p) - ridge @ weights
        weights += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, slope)
    return weights, means, scales


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text``, ``toxic`` and ``part`` (0 to 3) of about ``sample_rows`` labelled documents at most.

    They are chosen over the whole table by a hash of their id, and their ids, which the
    parameter bounds, go to the documents; no other text moves. Copies of a text count once.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    stored = Stages(docs.sparkSession).put(texts.select("doc_id", "text", "toxic", F.xxhash64("text").alias("_hash")))
    first = stored.groupBy("_hash").agg(F.min("doc_id").alias("doc_id"))
    return stored.join(first, ["_hash", "doc_id"]).select("text", "toxic", F.pmod(F.xxhash64("_hash"), F.lit(4)).alias("part"))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the ``text`` of ``docs`` and the ``toxic`` mark (0 or 1) of ``labels``, by ``doc_id``.

    Three quarters of a bounded sample give the lexicon. The others, whose words the lexicon hasn't
    seen, give the weights of the features. Without marks of both kinds, fixed weights are used.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    stems = learn_stems(sample.where("part < 3"))

    def measure(texts: list[str]) -> list:
        lexicon = _lexicon(stems)
        return [[features(t, lexicon, stems) for t in texts]]

    rows = map_texts(sample.where("part = 3"), measure, "x array<double>", keep=("toxic",)).toPandas()
    if rows.toxic.nunique() < 2:
        return ToxicityModel(stems, np.r_[-3.0, 1.0, np.zeros(5)], np.zeros(6), np.ones(6))
    return ToxicityModel(stems, *fit_logistic(np.stack(rows.x), rows.toxic.to_numpy(float)))


_lexicons: dict[tuple[str, ...], FuzzyLexicon] = {}


def _lexicon(stems: dict[str, float]) -> FuzzyLexicon:
    """One automaton per Python process, so that its steps and its cache serve all batches."""
    key = tuple(stems)
    if key not in _lexicons:
        _lexicons.clear()
        short = [s for s in stems if len(s) < STEM_LENGTHS[0]]
        _lexicons[key] = FuzzyLexicon([s for s in stems if len(s) >= STEM_LENGTHS[0]], whole=short)
    return _lexicons[key]


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score`` (0 to 1, higher: likelier toxic) of every document.

    The whole text counts. Null and empty texts get the score of a text without any finding.
    """

    def rate(texts: list[str]) -> list:
        lexicon = _lexicon(model.stems)
        x = np.array([features(t, lexicon, model.stems) for t in texts])
        z = model.weights[0] + (x - model.means) / model.scales @ model.weights[1:]
        return [1 / (1 + np.exp(-np.clip(z, -30, 30)))]

    return map_texts(docs, rate, "score double", text_col, keep)

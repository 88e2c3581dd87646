"""Documents packed into training sequences of a fixed length, with little left empty."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stormnest.llm.texts import map_texts
from stormnest.session import Stages

MAX_TOKENS = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
#: So many different words are remembered with their tokens, per Python process.
KNOWN_WORDS = 1 << 20
#: Words that the tokenizer gets at a time.
LINE_WORDS = 64
#: Pieces are packed in lots of about so many tokens and pieces. One task packs a lot, and each leaves at most a few sequences open.
LOT_TOKENS = 8_000_000
LOT_PIECES = 50_000


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold: tokens, documents (or pieces of them) and attention cost.

    The attention cost is the sum of the squared lengths, as tokens attend only to their own document. Limits
    that are not set are as large as the number of tokens lets them get.
    """

    tokens: int = MAX_TOKENS
    documents: int | None = None
    attention: int | None = None

    def capacities(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)


class WordTokens(dict):
    """Tokens of texts by way of their words; the vocabulary never spans ASCII white space.

    Every different word is encoded once and kept, as a number that stands for its tokens. Names of special
    tokens within a text are plain text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.added, self.tokens, self.ends = [], np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.added.append(word)
        return number

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of some words, one after the other, and where those of each word end.

        Words go to the tokenizer in lines, with a zero character after each, whose token nothing else has. Words that
        hold this character themselves give too many of these tokens; then each word is encoded by itself.
        """
        lines = [" \0 ".join([*words[i : i + LINE_WORDS], ""]) for i in range(0, len(words), LINE_WORDS)]
        encode = lambda parts: [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encode(lines)), "<u4")
        marks = np.flatnonzero(ids == encode(["\0"])[0][0])
        if len(marks) == len(words):
            return np.delete(ids, marks), marks - np.arange(len(marks))
        single = encode(words)
        return np.fromiter(chain.from_iterable(single), "<u4"), np.cumsum([len(ids) for ids in single])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self) > KNOWN_WORDS:
            self.forget()
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        ends_of_texts = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        distinct = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))
        numbers = distinct[coded.indices.to_numpy()]
        if self.added:
            tokens, ends = self._encode_words(self.added)
            self.tokens, self.ends = np.concatenate([self.tokens, tokens]), np.concatenate([self.ends, self.ends[-1] + ends])
            self.added = []
        begins, lengths = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.tokens[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[ends_of_texts[1:-1]])


@cache
def word_tokens(path: str) -> WordTokens:
    """Loaded once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordTokens(path)


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS, end_id: int = 0, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Documents as tokens, cut only where they are longer than a sequence.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length`` and
    ``ids`` (the tokens as little-endian 32-bit numbers). Every document ends with ``end_id``, so null
    and empty texts have one piece of one token. All pieces but a document's last have ``max_tokens`` tokens.
    """

    def cut(texts: list[str]) -> list:
        made = []
        for ids in word_tokens(vocabulary).encode(texts):
            ids = np.append(ids, np.array([end_id], "<u4"))
            made.append([ids[i : i + max_tokens].tobytes() for i in range(0, len(ids), max_tokens)])
        return [pa.array(made, pa.list_(pa.binary()))]

    encoded = map_texts(docs, cut, "_pieces array<binary>", text_col, (id_col,))
    pieces = encoded.select(F.col(f"`{id_col}`"), F.posexplode("_pieces").alias("piece", "ids"))
    start = F.col("piece").cast("bigint") * max_tokens
    return pieces.select(F.col(f"`{id_col}`"), "piece", start.alias("start"), (F.octet_length("ids") / 4).cast("bigint").alias("length"), "ids")


def best_fit(lengths: np.ndarray, limits: Limits = Limits(), rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    Pieces are placed from the longest to the shortest. Each goes to one of the open sequences that have room for
    it in every respect, or else to a new one. What a sequence has left is a vector of tokens, documents and attention
    cost, each as a share of its limit. By the rule ``norm``, the sequence with the shortest vector after
    the piece is placed gets it; by ``dot``, the one whose vector has the largest product with the
    piece's needs. Both weigh a resource by how much of it all pieces together need.
    """
    capacity = limits.capacities()
    sizes = lengths.astype(np.float64)
    needs = np.stack([sizes, np.ones_like(sizes), sizes**2]) / capacity[:, None]
    if (needs > 1).any():
        raise ValueError("a piece exceeds what an empty sequence can hold")
    weights = needs.sum(axis=1)
    weights = (weights / max(weights.max(), 1e-300)) ** 2
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, number, used, count, made = np.empty((3, 1024)), np.empty(1024, np.int64), np.empty(1024, np.int64), 0, 0
    slack = 1e-9  # for sums of shares
    smallest = needs.min(axis=1, initial=1) - slack
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, rest = needs[:, i, None], left[:, :count]
        fits = (rest + slack >= need).all(axis=0)
        if fits.any():
            score = weights @ (rest - need) ** 2 if rule == "norm" else -(weights * need[:, 0]) @ rest
            at = int(np.argmin(np.where(fits, score, np.inf)))
        else:
            if count == left.shape[1]:
                left, number, used = np.concatenate([left, left], axis=1), np.tile(number, 2), np.tile(used, 2)
            at, count = count, count + 1
            left[:, at], number[at], used[at] = 1, made, 0
            made += 1
        sequence[i], offset[i] = number[at], used[at]
        left[:, at] -= needs[:, i]
        used[at] += lengths[i]
        if (left[:, at] < smallest).any():  # no piece fits any more
            count -= 1
            left[:, at], number[at], used[at] = left[:, count], number[count], used[count]
    return sequence, offset


def pack(pieces: DataFrame, limits: Limits = Limits(), rule: str = "norm") -> DataFrame:
    """``pieces`` with the sequence that each goes to and its place there.

    ``pieces`` needs a column ``length``, in tokens. Returns its rows with all columns, ``sequence_id`` and ``offset``
    (tokens of the sequence before the piece). Pieces of a sequence follow each other without gaps from 0 on.
    Columns of ``pieces`` that are called like the new ones are left out. A piece over a limit ends the job with an error.

    Rows are stored and dealt out evenly to lots, whatever they hold; each lot is packed by itself.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    stored = Stages(pieces.sparkSession).put(pieces.select(row, F.monotonically_increasing_id().alias("number")))
    tokens, rows = stored.agg(F.sum("row.length"), F.count("*")).first()
    lots = max(1, -(-(tokens or 0) // LOT_TOKENS), -(-rows // LOT_PIECES))

    def place(lot: pa.Table) -> pa.Table:
        lengths = lot["row"].combine_chunks().field("length").to_numpy(zero_copy_only=False)
        sequence, offset = best_fit(lengths, limits, rule)
        first = lot["lot"][0].as_py() << 32
        return pa.table({"row": lot["row"], "sequence_id": sequence + first, "offset": offset})

    dealt = stored.select("row", F.pmod(F.xxhash64("number"), F.lit(lots)).alias("lot"))
    schema = StructType([dealt.schema["row"]]).add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("lot").applyInArrow(place, schema).select(*[F.col(f"row.`{c}`") for c in kept], "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every sequence: the tokens of its pieces in their order."""
    members = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(members, F.lit(b""), lambda ids, member: F.concat(ids, member["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))

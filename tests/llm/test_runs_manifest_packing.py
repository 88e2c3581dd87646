"""Repeated passages, the manifest and sequence packing against plain versions of themselves.

All texts in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormnest.llm import merkle, packing, runs

SCHEMA = "doc_id bigint, text string, lang string"
TEXTS = [None, "", " \n\t", "one", "to be " * 30, "x " * 5000, "a b c d " * 7 + "e", "na " * 23, "Ünï 日本語 é <|endoftext|>", "z" * 50_000]


def plain_runs(words, min_words=24, repeats=3):
    """Every period is tried from every place; a run with a smaller period inside is left out."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            part = words[start : start + length]
            if length >= max(min_words, repeats * period) and all(part[q:] != part[:-q] for q in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng, seen = random.Random(1), 0
    for _ in range(1500):
        letters, words = rng.choice([1, 2, 2, 3, 5]), []
        while len(words) < 100:
            words += [rng.randrange(letters) for _ in range(rng.randint(1, 12))] * rng.randint(1, 9)
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = rng.randrange(letters)
        expected = plain_runs(words)
        assert runs.find_runs(np.array(words)) == expected
        seen += len(expected)
    assert seen > 1000


def test_repeated_passages_of_texts(spark):
    found = {r.doc_id: r for r in runs.repeated_passages(spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS)], SCHEMA)).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        expected = plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == expected
        again = {w for s, n, q in expected for w in range(s + q, s + n)}
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in again)
    assert found[4].collapsed == "to be" and found[6].strongest == (0, 28, 4) and found[7].strongest is None


def test_strongest_run_has_most_repeats(spark):
    text = "a b c " * 10 + "q " + "d e " * 15 + "r " + "f g " * 15
    row = runs.repeated_passages(spark.createDataFrame([(1, text, None)], SCHEMA)).first()
    assert tuple(row.strongest) == (31, 30, 2) and len(row.runs) == 3


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The top of a tree and the siblings on each node's way there."""
    paths, covered = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            first = i - i % fanout
            for leaf in covered[i]:
                paths[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        covered = [sum(covered[i : i + fanout], []) for i in range(0, len(nodes), fanout)]
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 8])
def test_proofs_equal_a_plain_tree(spark, fanout):
    """Trees of one leaf, of a full node, of one more, and of several blocks; some ids are null or repeat."""
    sizes = {None: 1, "a": 8, "b": 9, "c": 700, "ä": 65}
    rows = [(None if i == 5 else i // 2 * 2 if i % 50 == 1 else i, f"t{lang}{i}", lang) for lang, n in sizes.items() for i in range(n)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = merkle.digest(F.col("doc_id"), F.col("text"), F.col("lang"))
    proved = merkle.proofs(docs.select("*", leaf.alias("leaf"), F.lit(1).alias("path"), F.lit(2).alias("tree")), fanout=fanout)
    found = {(r.text): r for r in proved.withColumn("again", merkle.fold(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.siblings_digest(F.col("path"))).collect()}
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append((row[0] is not None, row[0] or 0, sha(*map(written, row)), row[1]))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    subs = {lang: plain_tree([x[2] for x in sorted(trees[lang])], fanout) for lang in langs}
    root, upper = plain_tree([subs[lang][0] for lang in langs], fanout)
    for number, lang in enumerate(langs):
        for (_, _, digest, text), path in zip(sorted(trees[lang]), subs[lang][1]):
            path = path + upper[number]
            r = found.pop(text)
            assert (r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) == (digest, subs[lang][0], root, path)
            assert r.again == root and r.proof == sha(*[a + b for a, b in path]) and r.tree == 2
    assert not found


def test_changed_rows_do_not_fit_the_root(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "'en' as lang", "sha2(string(id), 256) as leaf")
    changed = merkle.fold(F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")), F.col("path"))
    assert [r.doc_id for r in merkle.proofs(docs).where(changed != F.col("root")).collect()] == [7]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)


def test_pieces_are_the_tokens_of_the_text(spark):
    plain = Tokenizer.from_file(vocabulary())
    plain.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)] * 2, SCHEMA)
    packed = packing.pack(packing.token_pieces(docs, vocabulary(), max_tokens=100), packing.Limits(tokens=100))
    rows = packed.collect()
    for i, text in enumerate(TEXTS):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r.start, r.piece, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert own == [(s, s // 100, len(ids[s : s + 100]), ids[s : s + 100].tobytes()) for s in range(0, len(ids), 100) for _ in range(2)]
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert max(map(len, joined.values())) <= 400 and sum(map(len, joined.values())) == 4 * sum(r.length for r in rows)
    assert all(joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids) for r in rows)


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(documents=4), packing.Limits(attention=2048**2 // 2)])
def test_packing_keeps_every_limit(rule, limits):
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(5.5, 1, 3000).astype(np.int64) + 1, 1400)
    sequence, offset = packing.best_fit(lengths, limits, rule)
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2])
    sums = np.stack([np.bincount(sequence, weights=n) for n in needs])
    assert (sums <= limits.capacities()[:, None]).all()
    order = np.lexsort((offset, sequence))
    gaps = offset[order][1:] - (offset + lengths)[order][:-1]
    assert (gaps[np.diff(sequence[order]) == 0] == 0).all() and (offset[order][np.append(True, np.diff(sequence[order]) > 0)] == 0).all()
    least = np.ceil((needs.sum(axis=1) / limits.capacities()).max())
    assert sums.shape[1] <= least * (1.01 if limits == packing.Limits() else 1.2)


def test_lots_are_packed_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOT_PIECES", 500)
    pieces = spark.range(3000).selectExpr("cast(null as bigint) as doc_id", "1 + id % 700 as length", "1 as lot", "2 as offset")
    rows = packing.pack(pieces).collect()
    used = defaultdict(int)
    for r in rows:
        used[r.sequence_id] += r.length
    assert len(rows) == 3000 and max(used.values()) <= 2048 and len({s >> 32 for s in used}) == 6
    assert len(used) <= sum(used.values()) / 2048 + 7


def test_a_piece_over_a_limit_is_an_error():
    with pytest.raises(ValueError):
        packing.best_fit(np.array([5, 3000]))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert runs.repeated_passages(none).count() == 0
    assert merkle.proofs(none.withColumn("leaf", F.lit("x"))).count() == 0
    assert packing.pack(packing.token_pieces(none, vocabulary())).count() == 0

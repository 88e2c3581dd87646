"""Text operators against brute force, exact round trips and held-out accuracy.

All texts, names and secrets in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stormnest.llm import exact, language, lengths, lines, mixture, pieces, pii, simhash, topk, toxicity
from stormnest.llm.cuckoo import CuckooFilter
from stormnest.llm.jobs import PIECES_FILE
from stormnest.llm.lexicon import FuzzyLexicon

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents with copies, near copies, shared lines, nulls, empty, blank and very long texts."""
    rng = random.Random(5)
    base, shared = words(rng, 400), words(rng, 12)
    texts = [base, base, base + " end", base.upper(), None, "", " \n ", "x" * 20_000, "1 2 " * 5_000, "Ünï ▁ \U0010ff41 日本\t語"]
    texts += [f"{words(rng, 30)}\n  {shared} \n{words(rng, 3)}" for _ in range(8)]
    return [(i, t, None if i == 3 else "en", f"s{i % 3}" if i % 5 else None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(63) for _ in range(40)]
    bits = {c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for c in centres for _ in range(25)}
    bits |= {-1, 0, 1 << 62}
    parent = {b: b for b in bits}

    def root(b):
        while parent[b] != b:
            b = parent[b]
        return b

    for a in bits:
        for b in bits:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = simhash.linked_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits bigint"), simhash.Stages(spark))
    assert {r.node: r.root for r in found.collect()} == {b: root(b) for b in bits if root(b) != b}


def test_near_duplicate_groups(docs, rows):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(found) == len(rows)
    assert found[0].component_id == found[1].component_id == found[3].component_id == 0
    assert {found[i].component_id for i in (4, 5, 6)} == {4}
    assert found[5].fingerprint == "0" * 16


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    for r in exact.exact_duplicates(docs).collect():
        text = rows[r.doc_id][1] or ""
        ids = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), r.doc_id == max(ids))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def plain_line_dedup(rows, min_docs=5):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    stays = lambda line, i: len(key(line)) < 40 or len(holders[key(line)]) < min_docs or max(holders[key(line)]) == i
    return {i: "\n".join(x for x in (t or "").split("\n") if stays(x, i)) for i, t, *_ in rows}


def test_repeated_lines(docs, rows):
    found = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert {i: r.text for i, r in found.items()} == plain_line_dedup(rows)
    assert sum(r.n_dropped for r in found.values()) == 7


def test_line_index_is_reversible(spark, docs, rows):
    index = lines.build_index(lines.line_holders(docs.where("doc_id < 15")))
    grown = lines.add_documents(index, docs.where("doc_id >= 15"))
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, index=grown).collect()} == plain_line_dedup(rows)
    left = docs.where("doc_id not in (12, 13, 14, 17)")
    shrunk = lines.remove_documents(grown, spark.createDataFrame([(12,), (13,), (14,), (17,)], "_id bigint"))
    kept = [r for r in rows if r[0] not in (12, 13, 14, 17)]
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(left, index=shrunk).collect()} == plain_line_dedup(kept)


def test_cuckoo_filter():
    keys = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, 5000)
    held = CuckooFilter.build(keys[:3000])
    assert held.contains(keys[:3000]).all() and held.contains(keys[3000:]).mean() < 0.01
    held.remove(keys[:1000])
    assert held.contains(keys[1000:3000]).all() and held.contains(keys[:1000]).mean() < 0.01


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [2.0, 1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors, "vec_id bigint, v array<float>").selectExpr("*").withColumn("weights", topk.scaled_integers(mixture.F.col("v")))
    found = defaultdict(list)
    for r in topk.top_inner_products(table.where("vec_id % 20 = 0"), table, 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    good = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors if i is not None and i not in (300, 301, 302)}
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        assert found[q] == [(i, -s) for s, i in scores[:7]]


def test_pieces_decode_to_the_text(docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    first = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, model), model).collect()}
    assert all(r.decoded == (rows[i][1] or "") for i, r in first.items())
    again = {r.doc_id: r.pieces for r in pieces.encode(docs.repartition(1), model).collect()}
    assert again == {i: r.pieces for i, r in first.items()}
    assert again != {r.doc_id: r.pieces for r in pieces.encode(docs, model, seed=12).collect()}


def test_segmentations_come_as_often_as_their_weights_say():
    voc = pieces.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), 0.3)
    weight = lambda text: float(voc.find(len(text), pieces._hashes(pieces._codes(text))[-1:])[1][0])

    def ways(text):
        return [(0.0, ())] if not text else [(w + weight(text[:n]), (text[:n], *p)) for n in range(1, len(text) + 1) for w, p in ways(text[n:])]

    expected = {p: np.exp(w) for w, p in ways(" then")}
    drawn, bounds = pieces.sample_pieces(["then"] * 40_000, np.arange(40_000) * 7919, voc)
    seen = Counter(tuple(voc.surface[i].decode() for i in drawn[a:b]) for a, b in zip(bounds, bounds[1:]))
    for way, chance in expected.items():
        assert abs(seen[way] / 40_000 - chance / sum(expected.values())) < 0.01


def test_sources_reach_their_weights(spark):
    made = spark.range(12_000).selectExpr("id as doc_id", "'some text' as text", "if(id % 3 = 0, null, if(id % 10 = 1, 'b', 'a')) as source")
    weights = spark.createDataFrame([(None, 1.0), ("a", 1.0), ("b", 2.0)], "_source string, weight double")
    mixed = mixture.mix_sources(made, weights, growth=2.0)
    seen = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(seen[s] / 24_000 - share) < 0.02 for s, share in ((None, 0.25), ("a", 0.25), ("b", 0.5)))


def test_length_histogram(spark):
    rng = random.Random(4)
    counts = [rng.choice((0, 3, 50, 5000, 9000, 9001)) for _ in range(200)]
    for r in lengths.length_histogram(spark.createDataFrame([(c,) for c in counts], "n_tokens bigint")).collect():
        limit = r.n_tokens
        assert r.n_docs == counts.count(limit) and r.docs_longer == sum(c > limit for c in counts)
        assert r.tokens_within == sum(c for c in counts if c <= limit)
        assert r.tokens_truncated == sum(min(c, limit) for c in counts) and r.tokens_total == sum(counts)


def test_languages(spark):
    rng = random.Random(6)
    say = {"aa": lambda n: words(rng, n), "bb": lambda n: words(rng, n).translate(str.maketrans("abcdefghij", "klmnopqrst"))}
    known = [(i, say[k](60), k) for i, k in enumerate(["aa", "bb"] * 30)]
    model = language.train(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    asked = [(0, say["aa"](50)), (1, say["bb"](50)), (2, say["aa"](60) + " " + say["bb"](30)), (3, None), (4, "12 34"), (5, "a")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id bigint, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["aa", "bb", "aa", "und", "und"]
    assert found[2].languages == ["aa", "bb"] and 0.6 < found[2].score < 0.73


def test_fuzzy_lexicon():
    lexicon = FuzzyLexicon(["rotten", "foul"])
    assert [m and m.edits for m in map(lexicon.match, ("rotten", "rottenly", "rottn", "rotxen", "(rrotten", "fool", "foul", "cotton"))] == [0, 0, 1, 1, 1, None, 0, None]


def test_toxicity_learns_and_finds_misspelled_terms(spark):
    rng = random.Random(7)
    texts = [(i, words(rng, 60) + (" zumpelig krottig" if i % 4 == 0 else "") + " " + words(rng, 20)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic"))
    asked = [(0, words(rng, 50)), (1, words(rng, 50) + " zumpelig krottig"), (2, None), (3, words(rng, 50) + " zumpelik krottig")]
    score = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(asked, "doc_id bigint, text string"), model).collect()}
    assert min(score[1], score[3]) > 0.5 > 0.3 > max(score[0], score[2])


def test_personal_data(spark):
    text = "Mail é.a.b@x.example.org, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-9999. password = \"a91bc37de9a04c1be77f\""
    found = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame([(1, text), (2, None), (3, "7 " * 9000)], "doc_id bigint, text string")).collect()}
    seen = {k: [text[s.start : s.end] for s in found[1][k]] for k in pii.PATTERNS}
    assert seen == {"email": [".a.b@x.example.org"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"], "secret": ["a91bc37de9a04c1be77f"]}
    assert not any(found[i][k] for i in (2, 3) for k in pii.PATTERNS)


def test_toxic_terms_are_all_kept(spark):
    """Each made-up term gives one stem, however many there are; the longer one says more than its beginning."""
    terms = ["".join(t) + "xx" for t in itertools.product("klmnopq", repeat=4)]
    texts = [(" ".join(terms) + " weakstrong", 1)] * 30 + [("weak plain", 0)] * 20 + [("plain", 0)] * 40
    learned = toxicity.learn_stems(spark.createDataFrame(texts, "text string, toxic int"))
    assert set(learned) == {t[:4] for t in terms} | {"weak", "weaks"}


def test_short_toxic_words_match_as_a_whole(spark):
    """The made-up words have two and three letters; longer words that begin like them say nothing."""
    rng = random.Random(8)
    texts = [(i, words(rng, 60) + (" (zug), xo." if i % 4 == 0 else " zuger xoxo") + " " + words(rng, 20)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic"))
    assert set(model.stems) == {"zug", "xo"}
    asked = [(0, words(rng, 50) + " zuger xoxo zu"), (1, words(rng, 50) + " Zug! xo")]
    score = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(asked, "doc_id bigint, text string"), model).collect()}
    assert score[1] > 0.5 > 0.3 > score[0]


def test_secrets_of_any_form(spark):
    """Made-up secrets before a full stop, in several parts, short or without a digit; the last texts have none."""
    token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0.dozjgNryP4J3jVmNHl0w5N_XgL0n3I9PlFUP0THsR8U"
    secrets = {"token = %s.": "a91bc37de9a04c1be77f", "token: %s. Then": token, "password: %s.": "hunter2", 'Passwort = "%s"': "letmein", "DB_PASSWORD=%s;": "Xy7!abQ"}
    texts = [form % secret for form, secret in secrets.items()]
    texts += ["to ann.smith-1234567890@x.example.org", "on node-cluster-12.example.org", "compass: north", "number 1234567890123456 of"] * 3
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [[s.found for s in r.secret] for r in sorted(found, key=lambda r: r.doc_id)] == [[s] for s in secrets.values()] + [[]] * 12


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    results = [
        simhash.near_duplicate_groups(none), exact.exact_duplicates(none), lines.drop_repeated_lines(none), pieces.encode(none, model),
        mixture.mix_sources(none), language.identify(none, language.train(none)), pii.personal_data(none),
        toxicity.score(none, toxicity.train(none, none.selectExpr("doc_id", "1 as toxic"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_columns_of_any_name(spark, docs, rows):
    """Columns that are named like those the operators work with change nothing."""
    names = "_id _text _key _hash _source _steps _dropped _first row cut key order line recipe bits node root size rate weight toxic part score".split()
    crowded = docs.select("*", *[mixture.F.lit(7).alias(n) for n in (*names, "n_lines", "copy", "pieces", "lang_pred", "keep_id")])
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    marks = docs.selectExpr("doc_id", "int(doc_id % 2) as toxic", "'x' as text")
    results = {
        "component_id": simhash.near_duplicate_groups, "keep_id": exact.exact_duplicates, "n_dropped": lines.drop_repeated_lines,
        "pieces": lambda d: pieces.encode(d, model), "copy": mixture.mix_sources, "lang_pred": lambda d: language.identify(d, language.train(d)),
        "email": pii.personal_data, "score": lambda d: toxicity.score(d, toxicity.train(d, marks)),
    }
    for column, operator in results.items():
        plain, same = (sorted((r.doc_id, str(r[column])) for r in operator(d).collect()) for d in (docs, crowded))
        assert plain == same, column


def test_toxic_rows_go_whatever_their_id(spark, tmp_path):
    """Made-up toxic texts without an id or with that of a clean one."""
    import corpus_pipeline

    rng = random.Random(9)
    texts = [(i, words(rng, 60) + (" zumpelig krottig" if i % 4 == 0 else ""), 0.5) for i in range(600)]
    texts += [(None, "null zumpelig krottig " + words(rng, 50), 0.5), (1, "same zumpelig krottig " + words(rng, 50), 0.5), (None, "clean", 0.5)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, score double")
    spark.range(2, 600).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {t for t in texts if "zumpelig" not in t[1]}


def test_pipeline(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    made = corpus_pipeline.run(spark, str(tmp_path))
    assert made.columns == [*docs.columns, "pieces"] and made.count()


def test_near_duplicates_are_dropped_by_row(spark):
    """Rows that share an id but no text stay; of rows that repeat both, one does."""
    rng = random.Random(10)
    a, b, c, d = (words(rng, 80) for _ in range(4))
    rows = [(1, a), (5, a), (5, b), (7, c), (7, c), (7, c), (None, d), (None, d), (None, b), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, t, i or 0) for i, t in rows], "doc_id bigint, text string, row int").repartition(4)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    found = sorted(((r.doc_id, r.text or "") for r in left.collect()), key=str)
    assert found == sorted([(1, a), (5, b), (7, c), (None, d), (9, "")], key=str)


def test_token_counts_with_long_white_space(spark):
    """The plain encoder counts the short forms; millions of spaces would end it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], lengths.RANKS_FILE)
    plain = lengths.encoding(path)
    texts = [form % (sign * 12_000) for sign in (" ", "\n", "\t ") for form in ("%sa", "a%s", "a%sb", "%s", "x\n%s\nend.")] + [None, ""]
    docs = spark.createDataFrame(list(enumerate([*texts, " " * 3_000_000 + "a"])), "doc_id bigint, text string")
    found = {r.doc_id: r.n_tokens for r in lengths.token_counts(docs, path).collect()}
    assert [found[i] for i in range(len(texts))] == [len(plain.encode_ordinary(t or "")) for t in texts]
    assert found[len(texts)] == 3_000_000


def test_many_addresses_in_one_text(spark):
    """Made-up addresses, of which every third has a part over 255."""
    parts = [f"10.{i // 250 % 250}.{i % 250}.{300 if i % 3 == 0 else 7}" for i in range(200_000)]
    text = " ".join(parts)
    ends = list(itertools.accumulate(len(p) + 1 for p in parts))
    row = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).selectExpr("transform(ip, s -> s.start) as starts").first()
    assert row.starts == [end - len(p) - 1 for i, (p, end) in enumerate(zip(parts, ends)) if i % 3]


def test_texts_in_many_languages_and_without_letters(spark):
    rng = random.Random(11)
    alphabets = {name: "".join(map(chr, range(first, first + 10))) for name, first in (("a", 97), ("b", 107), ("c", 0x3B1), ("d", 0x430), ("e", 0x561), ("f", 0x10D0))}
    say = lambda name, n: words(rng, n).translate(str.maketrans("abcdefghij", alphabets[name]))
    known = spark.createDataFrame([(i, say(name, 60), name) for i, name in enumerate([*alphabets] * 20)], "doc_id bigint, text string, lang string")
    asked = [(0, " ".join(say(name, 40) for name in "abcde")), (1, "1² ½ ① Ⅷ"), (2, say("f", 30))]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id bigint, text string"), language.train(known)).collect()}
    assert sorted(found[0].languages) == [*"abcde"] and found[1].lang_pred == "und" and found[2].languages == ["f"]


def test_long_words_are_cut_only_where_no_piece_goes_on():
    voc = pieces.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    spans = lambda text: [p for p in ((a + b).encode() for a, b in zip(text, text[1:])) if any(p in s for s in voc.surface)]
    assert list(pieces.units(" " + "then" * 300, voc)) == [" " + "then" * 300]
    mixed = " " + "then\U0010ff41日" * 300
    cut = list(pieces.units(mixed, voc))
    assert "".join(cut) == mixed and len(cut) > 3 and not any(spans(a[-1] + b[0]) for a, b in zip(cut, cut[1:]))
    drawn, _ = pieces.sample_pieces(["then" * 300], np.array([3]), voc)
    assert pieces.decode_pieces(drawn, voc.surface) == "then" * 300

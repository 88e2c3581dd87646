"""Personal data in documents: four kinds with a fixed form, and secrets that a trained classifier finds."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormnest.session import Stages

#: Words that name a secret, in the four languages of most corpora.
NAMES = (
    r"(?i:pass(?:word|wort|phrase)|(?<![a-z])passe?(?![a-z])|pwd|secret|token|api[_-]?key|access[_-]?key|credential|kennwort"
    r"|contraseña|(?<![a-z])clave|mot de passe)"
)
#: A name and the sign that gives it a value, up to where the value starts.
ASSIGNED = NAMES + r"""(?:[_-][A-Za-z0-9_-]{1,16})?["'\]]{0,2}\s{0,2}(?::=|=>|[=:])\s{0,2}"""
#: Candidates for secrets; the first form that fits counts.
CANDIDATES = (
    # Whatever a name is given as its value, within quotes or up to a sign that ends it.
    rf"""(?<=[=:>]\s{{0,2}}["'`])(?<={ASSIGNED}["'`])[^\s"'`]++(?=["'`])""",
    rf"""(?<=[=:>]\s{{0,2}}["'`]?)(?<={ASSIGNED}["'`]?)[^\s"'`=:>&,;<][^\s"'`&,;<>]*(?<![.:!?)\]}}])""",
    # Parts joined by dots, such as signed web tokens, one of them at least 12 signs long with letters and digits.
    r"(?<![A-Za-z0-9_/+.@-])(?=[A-Za-z0-9_.-]*?(?<![A-Za-z0-9_-])(?=[0-9_-]*+[A-Za-z])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{12})"
    r"[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)++(?!@[A-Za-z0-9])",
    # Runs of at least 12 letters, digits and signs of encoded keys, with a digit. Those that go on are addresses.
    r"(?<![A-Za-z0-9_/+.@-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+(?![.@][A-Za-z0-9])",
)

#: A match starts where a run of its characters starts or the last match ended, so that a run
#: without a match is read once and not once from each of its characters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": "|".join(CANDIDATES),
}
#: What a text must hold for the pattern to be worth trying.
NEEDED = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", "secret": r"[0-9=:]"}

#: How the keys of well-known services and signed web tokens begin.
KNOWN = r"^(AKIA|ASIA|gh[pousr]_|xox[abp]-|sk[-_]|eyJ)"
#: Characters before a candidate that the labelers may look at.
CONTEXT = 40

#: Matches whose places are added up at a time.
BLOCK = 128

SPAN = "struct<start:int,end:int,found:string,before:string>"
#: Labelers of candidates, in the order of their votes.
LABELERS = ("shape", "gazetteer", "context")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has the check digit of payment cards."""
    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return ~F.exists(F.split(found, r"\."), lambda part: ~part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def spans(text: Column, kind: str) -> Column:
    """Array of the valid matches of a kind: ``start`` and ``end`` in code points (end exclusive),
    the text ``found`` and up to ``CONTEXT`` characters ``before`` it.

    The texts between the matches give the places: a match starts after all gaps and matches
    before it. They are added up block by block, so the time grows with the number of matches.
    """
    pattern = PATTERNS[kind]
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        before = F.substring(pair["gap"], -CONTEXT, CONTEXT)
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"), before.alias("before"))
        keep = pair["found"].isNotNull() & _valid(kind, pair["found"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["all"], F.array(span))).otherwise(state["all"]).alias("all"))

    def place_all(pairs: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int"))
        block = lambda i: F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK))
        size = lambda pair: F.length(pair["gap"]) + F.coalesce(F.length(pair["found"]), F.lit(0))
        add = lambda begins, i: F.concat(begins, F.array(F.element_at(begins, -1) + F.aggregate(block(i), F.lit(0), lambda n, pair: n + size(pair))))
        begins = F.aggregate(blocks, F.array(F.lit(0)), add)
        spans_of = lambda begin, i: F.aggregate(block(i), F.struct(begin.alias("at"), none.alias("all")), place, lambda state: state["all"])
        return F.flatten(F.transform(F.slice(begins, F.lit(1), F.size(blocks)), spans_of))

    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    placed = F.transform(F.array(pairs), place_all)[0]  # binds the pairs, which are then made only once
    return F.when(text.rlike(NEEDED[kind]), placed).otherwise(none)


def votes(found: Column, before: Column) -> list[Column]:
    """What each of ``LABELERS`` says of a candidate: 1 for a secret, 0 for something else, -1 for nothing."""
    mixed = found.rlike("[0-9].*[A-Za-z].*[0-9]")
    named = before.rlike(ASSIGNED + """["'`]?$""")  # people choose passwords of any shape
    shape = F.when(mixed & found.rlike("^[0-9a-f]{16,}$|^(?=.*[A-Z])(?=.*[a-z]).{20,}$"), 1).when(~mixed & ~named, 0).otherwise(-1)
    known = found.rlike(KNOWN) | before.rlike(NAMES)
    context = F.when(before.rlike(r"""[=:]\s*["']?$"""), 1).when(before.rlike(r"[A-Za-z]\s$"), 0).otherwise(-1)
    return [shape, F.when(known, 1).otherwise(0), context]


def features(found: Column, before: Column) -> list[Column]:
    """What the span classifier sees of a candidate: its letters and the votes for a secret."""
    length = F.length(found)
    share = lambda signs: F.length(F.regexp_replace(found, f"[^{signs}]", "")) / length
    return [
        F.least(length, F.lit(64)) / 64, share("0-9"), share("A-Z"), share("a-f0-9"),
        *[F.greatest(vote, F.lit(0)).cast("double") for vote in votes(found, before)],
    ]


def secret_probabilities(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> dict[tuple[int, ...], float]:
    """How likely a candidate with certain votes is a secret, from vote counts alone.

    Nobody has marked the truth, so it is estimated together with each labeler's reliability by
    expectation-maximisation: votes that agree more often than chance raise each other's weight.
    ``patterns`` has one entry per combination of votes, at most 3 to the power of the labelers.
    """
    belief = {v: (1 + sum(x == 1 for x in v)) / (2 + sum(x >= 0 for x in v)) for v, _ in patterns}
    for _ in range(steps):
        positive = sum(n * belief[v] for v, n in patterns)
        total = sum(n for _, n in patterns)
        sides = []
        for side, size in ((1, positive), (0, total - positive)):
            weight = lambda v: belief[v] if side else 1 - belief[v]
            seen = [[sum(n * weight(v) for v, n in patterns if v[i] == vote) for vote in (-1, 0, 1)] for i in range(len(patterns[0][0]))]
            sides.append(((size + 1) / (total + 2), [[(x + 0.1) / (size + 0.3) for x in row] for row in seen]))
        chance = lambda v, side: side[0] * math.prod(row[x + 1] for row, x in zip(side[1], v))
        belief = {v: chance(v, sides[0]) / (chance(v, sides[0]) + chance(v, sides[1])) for v, _ in patterns}
    return belief


def train_secret_classifier(candidates: DataFrame) -> list[float]:
    """Constant and weights of a logistic regression that tells secrets from other candidates.

    ``candidates`` has ``found`` and ``before``. Every combination of votes gets its probability from
    the labelers' agreement; each candidate then counts as a secret by that probability and as
    something else by the rest. Without candidates, nothing is a secret.
    """
    found, before = F.col("found"), F.col("before")
    voted = candidates.select("found", "before", F.array(*votes(found, before)).alias("votes"))
    counted = [(tuple(r.votes), r.n) for r in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()]
    if not counted:
        return [-1.0] + [0.0] * len(features(F.lit(""), F.lit("")))
    belief = secret_probabilities(counted)
    probability = F.coalesce(*[F.when(F.col("votes") == F.array(*map(F.lit, v)), F.lit(p)) for v, p in belief.items()])
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), probability.alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - probability).alias("weight"))))
    rows = voted.select(F.array(*features(found, before)).alias("x"), sides.alias("side"))
    rows = rows.groupBy("x", "side.label").agg(F.sum("side.weight").alias("weight")).where("weight > 0")
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows.withColumn("features", array_to_vector("x")))
    return [model.intercept, *model.coefficients]


def personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Where personal data stand in every text.

    Returns one row per row of ``docs``: ``id_col`` and one array of spans (``start``, ``end``, ``found``,
    ``before``) for each kind: ``email``, ``ip``, ``card``, ``phone`` and ``secret``. The first four follow fixed
    patterns: parts of an address are at most 255, card numbers have 13 to 19 digits with a right
    check digit, phone numbers 9 to 15 digits. Matches that fail are left out. A ``secret`` is a
    password, key or token by a classifier that is trained on the given texts themselves, without
    marked examples. Its candidates are long runs with a digit, tokens of several parts, and whatever follows
    a name such as ``password`` with ``=`` or ``:``. A null text has no spans.

    Each text is read once; all else works on the spans.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    stages = Stages(docs.sparkSession)
    found = stages.put(docs.select(F.col(f"`{id_col}`").alias("_id"), *[spans(text, kind).alias(kind) for kind in PATTERNS]))
    weights = train_secret_classifier(found.select(F.explode("secret").alias("s")).select("s.found", "s.before"))

    def is_secret(span: Column) -> Column:
        terms = (F.lit(float(w)) * x for w, x in zip(weights[1:], features(span["found"], span["before"])))
        return F.lit(float(weights[0])) + sum(terms, F.lit(0.0)) > 0

    return found.select(F.col("_id").alias(id_col), *[k for k in PATTERNS if k != "secret"], F.filter("secret", is_secret).alias("secret"))


def span_list(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of the spans of these kinds, joined by commas."""

    def written(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(written, kinds)), ",")

"""Personal data and credentials in texts, as column expressions only.

E-mail addresses, IP addresses, payment cards and phone numbers have forms
strict enough for a pattern and a check of their digits.  Credentials have
not.  Three labelers vote on every candidate for them: the characters of the
value, a list of telling names before it, and the assignment around it.
Expectation maximisation estimates from the votes alone how reliable each
labeler is, and its soft labels train a naive Bayes classifier on the form of
the value, which decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns by kind, in the order of results.  Repeats never give characters back, and a run of
#: characters is tried once from its start or the end of the last match, so long runs cost no more.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTES = r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
#: A value of 12 characters or more with a digit, and the name and sign that may assign it.
VALUE = r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
CREDENTIAL = (r"(?:(?<![A-Za-z0-9_+/-])[A-Za-z_-]{2,30}+[\"']?+ {0,3}+[=:] {0,3}+[\"']?+|(?<![A-Za-z0-9_+/-]))" + VALUE)
#: Names that announce a credential.
NAMES = ["api", "auth", "credential", "key", "passwd", "password", "pwd", "secret", "token"]
KINDS = ["email", "ip", "card", "phone", "secret"]
LABELERS = ["characters", "name", "assigned"]
FORMS = ["length", "digits", "hex"]
NO_SPANS = "array<struct<kind:int,start:int,end:int,text:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def find(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Spans of the valid matches of ``pattern``: kind, start, end (in characters) and text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("text"))
        more = F.when(F.coalesce(valid(pair["match"]), F.lit(False)), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), more.cast(NO_SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def fixed_spans(text: Column) -> Column:
    """All e-mail, IP, card and phone spans, by kind and then start."""
    none = F.array().cast(NO_SPANS)
    has = lambda pattern, spans: F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)
    number = lambda m: F.length(digits(m))
    return F.concat(
        F.when(F.contains(text, F.lit("@")), find(text, "email", EMAIL, lambda m: m.isNotNull())).otherwise(none),
        has(r"[0-9]\.[0-9]", find(text, "ip", IP, lambda m: F.regexp_like(m, F.lit(BYTES)))),
        has("[0-9][0-9 -]{14}", find(text, "card", CARD, lambda m: number(m).between(16, 19) & F.call_function("luhn_check", digits(m)))),
        F.when(F.contains(text, F.lit("+")), find(text, "phone", PHONE, lambda m: number(m).between(8, 15))).otherwise(none))


def candidates(text: Column, spans: Column) -> Column:
    """Values that may be credentials and lie outside ``spans``, with votes and form."""
    found = F.when(F.regexp_like(text, F.lit("[0-9]")), find(text, "secret", CREDENTIAL, lambda m: m.isNotNull())).otherwise(
        F.array().cast(NO_SPANS))

    def describe(span: Column) -> Column:
        value = F.regexp_extract(span["text"], "(" + VALUE + ")$", 1)
        start, size, numbers = span["end"] - F.length(value), F.length(value), F.length(digits(value))
        before = F.lower(F.substring(span["text"], F.lit(1), F.length(span["text"]) - size))
        return F.struct(
            start.alias("start"), span["end"].alias("end"),
            (F.regexp_like(value, F.lit("[A-Za-z]")) & (numbers >= 3)).cast("int").alias("characters"),
            F.regexp_like(before, F.lit("|".join(NAMES))).cast("int").alias("name"),
            F.regexp_like(before, F.lit("[=:]")).cast("int").alias("assigned"),
            F.least(F.floor(size / 8), F.lit(5)).cast("int").alias("length"),
            F.floor(4 * numbers / size).cast("int").alias("digits"),
            F.regexp_like(value, F.lit("^[0-9a-f]+$")).cast("int").alias("hex"))

    free = lambda c: ~F.exists(spans, lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"]))
    return F.filter(F.transform(found, describe), free)


def estimate(votes: dict[tuple[int, ...], float], rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Share of true candidates, and how often each labeler votes yes on true and on false ones.

    ``votes`` counts the candidates by their votes.  Labelers are taken as
    independent given the truth; the start assumes that they are mostly right.
    """
    total = sum(votes.values())
    share, rates = 0.5, [(0.8, 0.2)] * len(LABELERS)
    for _ in range(rounds):
        true = {v: truth(v, share, rates) * n for v, n in votes.items()}
        yes = sum(true.values())
        share = (yes + 1) / (total + 2)
        rates = [((sum(t for v, t in true.items() if v[i]) + 1) / (yes + 2),
                  (sum(votes[v] - t for v, t in true.items() if v[i]) + 1) / (total - yes + 2)) for i in range(len(LABELERS))]
    return share, rates


def truth(votes: tuple[int, ...], share: float, rates: list[tuple[float, float]]) -> float:
    """Probability that a candidate with these votes is true."""
    yes = share * math.prod(t if v else 1 - t for v, (t, _) in zip(votes, rates, strict=True))
    no = (1 - share) * math.prod(f if v else 1 - f for v, (_, f) in zip(votes, rates, strict=True))
    return yes / (yes + no)


def train(docs: DataFrame, text: str = "text") -> dict[str, dict[int, float]]:
    """Log odds of the classifier: ``prior`` and one entry for each value of each feature.

    Features are the form of the value and the votes.  Candidates of the whole
    corpus count; only their counts by feature values, a few hundred rows at
    most whatever the corpus, reach the driver.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.explode(candidates(value, fixed_spans(value))).alias("c"))
    counted = found.groupBy(*(F.col("c")[n].alias(n) for n in LABELERS + FORMS)).count().collect()
    votes: dict[tuple[int, ...], float] = {}
    for row in counted:
        votes[row[:3]] = votes.get(row[:3], 0) + row["count"]
    if not votes:
        return {}
    share, rates = estimate(votes)
    odds: dict[str, dict[int, float]] = {"prior": {0: math.log(share / (1 - share))}}
    for name in LABELERS + FORMS:
        yes, no = {}, {}
        for row in counted:
            true = truth(row[:3], share, rates)
            yes[row[name]] = yes.get(row[name], 1.0) + true * row["count"]
            no[row[name]] = no.get(row[name], 1.0) + (1 - true) * row["count"]
        odds[name] = {v: math.log(yes[v] / sum(yes.values()) * sum(no.values()) / no[v]) for v in yes}
    return odds


def find_personal_data(docs: DataFrame, odds: dict[str, dict[int, float]], text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start and end in characters, by kind and then start.

    ``odds`` comes from ``train``; without any, no credentials are found.  A
    null or empty text has no spans.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def score(c: Column) -> Column:
        parts = [F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in odds[n].items() for x in pair)), c[n]), F.lit(0.0))
                 for n in LABELERS + FORMS]
        return sum(parts, F.lit(odds["prior"][0]))

    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    def add(fixed: Column) -> Column:
        if not odds:
            return F.transform(fixed, plain)
        secret = lambda c: F.struct(F.lit(KINDS.index("secret")).alias("kind"), c["start"].alias("start"), c["end"].alias("end"))
        return F.concat(F.transform(fixed, plain), F.transform(F.filter(candidates(value, fixed), lambda c: score(c) > 0), secret))

    # A lambda over an array of one names the fixed spans, so they are computed once.
    return docs.withColumn("spans", F.transform(F.array(fixed_spans(value)), add)[0])


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping ones are covered together."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        label = F.when(span["start"] >= state["at"], F.get(names, span["kind"])).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(gap, label)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)

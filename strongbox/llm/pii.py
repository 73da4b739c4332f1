"""Personal data found by weak supervision: labelers vote, their reliabilities are estimated, a classifier decides."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongbox.llm.common import written
from strongbox.llm.spans import matches

#: Certain kinds, in the order in which they are listed, with their patterns.
CERTAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates that need a verdict: grouped digits without a plus sign, and addresses with the at sign spelled out.
UNCERTAIN = {
    "number": r"(?<![0-9A-Za-z.+$-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,6}){2,5}+(?![0-9A-Za-z%])",
    "contact": r"[A-Za-z0-9._-]{2,64}\x20?[\[({]\x20?at\x20?[\])}]\x20?[A-Za-z0-9-]{2,64}(?:\x20?(?:\.|[\[({]\x20?dot\x20?[\])}])\x20?[A-Za-z0-9-]{2,64})+",
}
KINDS = [*CERTAIN, *UNCERTAIN]
#: Ends of mail domains, and calling codes without the plus sign or with a leading zero.
DOMAIN_ENDS = "com|org|net|edu|gov|info|io|de|fr|es|uk|eu|example"
AREA_STARTS = r"0[1-9]|1[\x20./-]|33|34|44|49"
CLUES = r"(?i)(?:\b(?:call|phone|tel|telephone|mobile|fax|mail|e-mail|email|contact|reach|write|ssn|card|account|iban)\b[^A-Za-z0-9]*(?:\w+\W+){0,2})$"
COUNTS = r"(?i)(?:\b(?:version|page|pages|chapter|lines?|figure|table|isbn|total|since|from|on|in)\b|[=<>*/$#])[^A-Za-z0-9]*$"


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _certain(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return (_digits(value) <= 19) & F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))
    if kind == "phone":
        return _digits(value).between(9, 15)
    return F.lit(True)


def _votes(value: Column, before: Column) -> dict[str, Column]:
    """1 or 0 from each labeler: two patterns, a gazetteer, and words that speak for and against."""
    return {
        "shape": value.rlike(r"^(?:\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){2,4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|.*[A-Za-z].*)$").cast("int"),
        "length": (_digits(value).between(9, 15) | value.rlike("[A-Za-z]{2}")).cast("int"),
        "gazetteer": value.rlike(rf"^\(?(?:{AREA_STARTS})|[^0-9A-Za-z](?:{DOMAIN_ENDS})$").cast("int"),
        "clue": before.rlike(CLUES).cast("int"),
        "plain": (~before.rlike(COUNTS)).cast("int"),
    }


VOTES = ("shape", "length", "gazetteer", "clue", "plain")
FEATURES = ("groups", "letters")
VERDICT = "struct<kind:string,rank:int,start:bigint,end:bigint,certain:boolean," + ",".join(f"{v}:int" for v in VOTES + FEATURES) + ">"


def candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and an array of candidate spans with votes and features, certain kinds included."""
    body = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    found = body.select(key, *(matches(F.col("__text"), p).alias(f"__{k}") for k, p in (CERTAIN | UNCERTAIN).items()))

    def judged(kind: str) -> Column:
        spans = F.col(f"__{kind}")
        if kind in CERTAIN:
            spans = F.filter(spans, lambda s: _certain(kind, s["value"]))

        def judge(s: Column) -> Column:
            groups = F.least(F.size(F.split(s["value"], "[^0-9A-Za-z]+")), F.lit(5))
            fields = [F.lit(kind), F.lit(KINDS.index(kind)), s["start"], s["end"], F.lit(kind in CERTAIN), *_votes(s["value"], s["before"]).values()]
            return F.struct(*fields, groups, s["value"].rlike("[A-Za-z]").cast("int")).cast(VERDICT)

        return F.transform(spans, judge)

    sure = found.select("*", F.concat(*map(judged, CERTAIN)).alias("__sure"))

    def apart(spans: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists("__sure", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))

    return sure.select(key, F.concat("__sure", *(apart(judged(k)) for k in UNCERTAIN)).alias("spans"))


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over counts of vote patterns.

    Returns the share of true spans, and for each labeler how often it votes 1
    on true and on false spans. Starts from the majority of votes.
    """
    width = len(next(iter(patterns), ()))
    belief = {p: min(0.95, max(0.05, sum(p) / max(1, width))) for p in patterns}
    prior, rates = 0.5, [(0.7, 0.3)] * width
    for _ in range(rounds if patterns else 0):
        true = sum(n * belief[p] for p, n in patterns.items())
        false = sum(patterns.values()) - true
        prior = (true + 1) / (true + false + 2)
        rates = [
            (
                (sum(n * belief[p] * p[i] for p, n in patterns.items()) + 1) / (true + 2),
                (sum(n * (1 - belief[p]) * p[i] for p, n in patterns.items()) + 1) / (false + 2),
            )
            for i in range(width)
        ]
        for p in patterns:
            yes = prior * math.prod(a if v else 1 - a for v, (a, _) in zip(p, rates))
            no = (1 - prior) * math.prod(b if v else 1 - b for v, (_, b) in zip(p, rates))
            belief[p] = yes / (yes + no)
    return prior, rates


def train(cells: dict[tuple[int, ...], int], votes: int, steps: int = 400, rate: float = 1.0) -> list[float]:
    """Weights (the last is the bias) of a logistic span classifier.

    ``cells`` counts spans by votes and features. Its targets are the
    probabilities that the labelers' estimated reliabilities give.
    """
    patterns: dict[tuple[int, ...], int] = {}
    for cell, n in cells.items():
        patterns[cell[:votes]] = patterns.get(cell[:votes], 0) + n
    prior, rates = reliabilities(patterns)
    width = len(next(iter(cells), ())) + 1
    weights, total = [0.0] * width, sum(cells.values())
    for _ in range(steps if cells else 0):
        slope = [1e-3 * w for w in weights]
        for cell, n in cells.items():
            yes = prior * math.prod(a if v else 1 - a for v, (a, _) in zip(cell, rates))
            no = (1 - prior) * math.prod(b if v else 1 - b for v, (_, b) in zip(cell, rates))
            x = (*cell, 1)
            guess = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            for i, v in enumerate(x):
                slope[i] += n / total * (guess - yes / (yes + no)) * v
        weights = [w - rate * g / 3 for w, g in zip(weights, slope)]
    return weights


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (``kind``, ``start``, ``end``, ``certain``) of every document, by kind, then start.

    E-mail and network addresses, card numbers and international phone numbers
    that pass their checks are certain. Other candidates (``number``,
    ``contact``) count if the trained classifier gives them one half or more.
    All documents' candidates are counted by votes and features, a table of
    fixed size, from which reliabilities and classifier are fitted. NULL and
    empty texts have no spans; every input row gives one row.
    """
    found = written(candidates(docs, key, text), "personal-data")
    cell = [F.col(f"s.{c}") for c in VOTES + FEATURES]
    counted = found.select(F.explode("spans").alias("s")).groupBy(*cell).count().collect()
    weights = train({tuple(r)[:-1]: r["count"] for r in counted}, len(VOTES))

    def accepted(s: Column) -> Column:
        return s["certain"] | (sum((w * s[c] for w, c in zip(weights, VOTES + FEATURES)), F.lit(weights[-1])) >= 0)

    kept = F.filter("spans", accepted) if counted else F.col("spans")
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(s["rank"], s["start"], s["end"], s["kind"], s["certain"])))
    shown = F.transform(ordered, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "certain"))))
    return found.select(key, shown.alias("spans"))

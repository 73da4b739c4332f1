"""Quality rules: text statistics in SQL functions, and decision lists learned from labelled statistics."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09\x0A\x0B\x0C\x0D]+"
#: Words in one window of the search for repeated passages; windows are built by doubling.
WINDOW = 8
#: Shares that the learned rules compare with thresholds, as one count over another.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}
#: Thresholds are taken at these quantiles of each share over the good documents.
QUANTILES = (0.002, 0.02, 0.98, 0.998)


def statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and word, symbol, line and repetition counts of every text (NULL: none), as bigint.

    Repeated windows are found inside the row: windows are hashed, and only if
    two are equal are they sorted so that equal ones become neighbours.
    """
    body = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = body.select(
        key,
        F.array_remove(F.split("text", SPACE, -1), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^A-Z]+", "")).alias("n_upper"),
    )
    hashed = split.select(
        key,
        "n_symbols",
        "n_upper",
        F.length(F.array_join("words", "")).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    size = F.size("hashes")
    seen = hashed.withColumn("windows", F.col("hashes"))
    for step in (1, 2, 4):  # windows of 2, 4 and then 8 words, each joined from two halves
        later = F.slice("windows", F.lit(step + 1), F.greatest(F.size("windows") - step, F.lit(0)))
        seen = seen.withColumn("windows", F.zip_with("windows", later, lambda a, b: F.xxhash64(a, b)))
    whole = F.slice("windows", F.lit(1), F.greatest(size - WINDOW + 1, F.lit(0)))
    seen = seen.withColumn("windows", whole)
    pairs = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = seen.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs).alias("pairs")).drop("windows")
    repeated = F.filter(
        "pairs", lambda p, j: (p["h"].eqNullSafe(F.get("pairs", j - 1)["h"])) | (p["h"].eqNullSafe(F.get("pairs", j + 1)["h"]))
    )
    found = ordered.select("*", F.array_sort(F.transform(repeated, lambda p: p["i"])).alias("starts")).drop("pairs")
    steps = F.zip_with("starts", F.slice("starts", F.lit(2), F.size("starts")), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + F.coalesce(step, F.lit(WINDOW)))
    counts = {
        "n_words": size,
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": F.when(F.col("starts").isNull(), 0).otherwise(covered),
        "n_upper": F.col("n_upper"),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
    }
    return found.select(key, *(c.cast("bigint").alias(n) for n, c in counts.items()))


@dataclass(frozen=True)
class Condition:
    """A share above or below a threshold; a share of a text without words never meets it."""

    share: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.try_divide(*SHARES[self.share])
        return F.coalesce(value > self.threshold if self.above else value < self.threshold, F.lit(False))


Rule = tuple[Condition, ...]
Cells = list[tuple[frozenset[Condition], bool, bool, int]]


def cells(stats: DataFrame, labels: DataFrame, key: str, label: str) -> Cells:
    """Labelled documents counted by the conditions they meet, by label and by growing or pruning part.

    The table has at most 5 ranges for each of 5 shares, 2 labels and 2 parts,
    whatever the number of documents. NULL labels do not count.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("__key"), (F.col(label) == 0).alias("bad")).distinct()
    rows = stats.join(known, F.col(key) == F.col("__key")).select(
        "bad", (F.pmod(F.xxhash64("__key"), F.lit(3)) != 0).alias("grow"), *(F.try_divide(*c).alias(n) for n, c in SHARES.items())
    )
    rows = rows.where(F.col("word_length").isNotNull())
    found = rows.where(~F.col("bad")).agg(*(F.percentile_approx(n, list(QUANTILES), 10000).alias(n) for n in SHARES)).first()
    limits = {n: sorted(set(found[n] or ())) for n in SHARES}
    tests = [Condition(n, above, t) for n in SHARES for t in limits[n] for above in (True, False)]
    if not tests:
        return []
    met = F.array(*(F.col(t.share) > t.threshold if t.above else F.col(t.share) < t.threshold for t in tests))
    counted = rows.groupBy("bad", "grow", met.alias("met")).count().collect()
    return [(frozenset(t for t, m in zip(tests, r["met"]) if m), r["bad"], r["grow"], r["count"]) for r in counted]


def _weigh(data: Cells, rule: Iterable[Condition], grow: bool) -> tuple[int, int]:
    """Bad and good documents that meet every condition."""
    wanted = frozenset(rule)
    hit = [(bad, n) for met, bad, part, n in data if part == grow and wanted <= met]
    return sum(n for bad, n in hit if bad), sum(n for bad, n in hit if not bad)


def learn(data: Cells, most_rules: int = 12, precision: float = 0.9) -> list[Rule]:
    """An ordered list of conjunctions that mark bad documents, by sequential covering.

    Each rule grows by the condition with the largest information gain, then
    drops its last conditions as long as that does not make it worse on the
    part kept for pruning. Documents that a rule covers leave the data. The
    list ends when a new rule is not precise enough.
    """
    found: list[Rule] = []
    data = list(data)
    while len(found) < most_rules:
        rule: Rule = ()
        bad, good = _weigh(data, rule, True)
        while bad and good and len(rule) < 3:
            def gain(test: Condition) -> float:
                b, g = _weigh(data, (*rule, test), True)
                return b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0

            tests = sorted({t for met, *_ in data for t in met}, key=lambda t: (t.share, t.above, t.threshold))
            best = max(tests, key=gain, default=None)
            if best is None or gain(best) <= 0:
                break
            rule = (*rule, best)
            bad, good = _weigh(data, rule, True)

        def worth(part: Rule) -> float:
            b, g = _weigh(data, part, False)
            return (b - g) / (b + g) if b + g else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        bad, good = (sum(x) for x in zip(_weigh(data, rule, True), _weigh(data, rule, False)))
        if not rule or bad < 2 or bad < precision * (bad + good):
            break
        found.append(rule)
        data = [c for c in data if not frozenset(rule) <= c[0]]
    return found


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets, from 1, or NULL."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        met = rule[0].column()
        for test in rule[1:]:
            met = met & test.column()
        out = F.when(met, i).otherwise(out)
    return out

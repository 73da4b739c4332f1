"""Secret scans over content-addressed text, remembered in a ledger."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongbox.llm.spans import matches


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; ``accept`` says which matches count. A changed rule needs a new version."""

    kind: str
    pattern: str
    accept: Callable[[Column], Column] = lambda value: F.lit(True)
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: From a private key's first line through its last one. Where that is missing, or another mark comes first, to the end of
#: the key's base64 lines: long ones, then one that may be short. Line breaks may be written as \n, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"""|(?:(?:[\s>#*"']|\\[nr])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/]{20,}+={0,2}))*+"""
    r"(?:(?:\r?\n|\\n)[\x20\t>#*]*+[A-Za-z0-9+/]++={0,2}(?=[\x20\t\r]*+(?:\n|\\n|\z)))?+)"
)

RULES = (
    Rule("assign", ASSIGN, lambda value: F.length(F.regexp_extract(value, ASSIGN, 1)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]+", lambda value: F.length(value) >= 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("service_token", r"(?:gh[oprsu]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
)

LEDGER = "blob string, rules array<string>, findings array<struct<kind:string,start:bigint,end:bigint>>"


def scan(
    versions: DataFrame, ledger: str, paths: Sequence[str] = ("doc_id",), text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """The ``paths`` columns of every row and its ``findings``: ``kind``, ``start`` and ``end`` of each secret.

    ``versions`` holds one row per stored version of a file, in any number. A
    text's SHA-256 is its blob. Blobs are scanned once however many rows hold
    them, and only with rules (by kind and version) that the ledger does not
    list for them; what is found is appended to the ledger, a Parquet folder
    that is made when missing, and joined back to all rows. Findings are sorted
    by start, then in the order of ``rules``; what other versions of a rule
    found is left out. A NULL text is an empty one and repeated rows stay. An
    interrupted run leaves the ledger usable.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.sha2(body, 256).alias("blob"), body.alias("body"))
    names = [r.name for r in rules]

    known = spark.read.schema(LEDGER).parquet(ledger)
    done = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    complete = done.where(F.size(F.array_except(F.array(*map(F.lit, names)), "done")) == 0)
    todo = blobs.join(complete, "blob", "left_anti").dropDuplicates(["blob"]).join(done, "blob", "left")
    unseen = {r: ~F.coalesce(F.array_contains("done", r.name), F.lit(False)) for r in rules}

    def found(rule: Rule) -> Column:
        hits = F.filter(matches(F.col("body"), rule.pattern), lambda s: rule.accept(s["value"]))
        return F.when(unseen[rule], hits).alias(rule.kind)

    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")

    def named(rule: Rule) -> Column:
        spans = F.transform(rule.kind, lambda s: F.struct(F.lit(rule.kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        return F.coalesce(spans, none)

    todo.select("blob", F.array_compact(F.array(*(F.when(unseen[r], F.lit(r.name)) for r in rules))).alias("rules"), *map(found, rules)).select(
        "blob", "rules", F.concat(*map(named, rules)).alias("findings")
    ).write.mode("append").parquet(ledger)

    order = F.array(*(F.lit(r.kind) for r in rules))
    version = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.name)))
    valid = F.filter("findings", lambda s: F.array_contains("rules", version[s["kind"]]))
    current = spark.read.schema(LEDGER).parquet(ledger).select("blob", valid.alias("findings")).where(F.size("findings") > 0)
    current = current.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("found"))
    ranked = F.transform("found", lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"]))
    sorted_spans = F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    current = current.select(F.col("blob").alias("__blob"), sorted_spans.alias("findings"))
    every = versions.select(*paths, F.sha2(body, 256).alias("__at"))
    return every.join(current, F.col("__at") == F.col("__blob"), "left").select(*paths, F.coalesce("findings", none).alias("findings"))

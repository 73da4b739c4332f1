"""From raw documents to training tokens: five stages, each stored before the next one reads it.

Every stage takes (spark, docs, data_dir) and works on all documents that the
one before it kept. All but the last return the columns of ``documents``.
Texts may be NULL or empty, and ids may repeat or be NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongbox.llm import decontaminate, quality, secrets, simhash, tokens
from strongbox.llm.common import table, written
from strongbox.session import fresh_dir

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3
#: What stands in a text where a secret stood.
MASK = "[secret]"


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that operators carry it along without a join."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; every fifth label is left out of its training."""
    labels = table(spark, data_dir, "labels").where(quality.fold("doc_id", 5) != 0)
    model = quality.train(docs, labels)
    return quality.score(_whole_rows(docs), model, "row").where(F.col("score") >= LEAST_QUALITY).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Where ids repeat, the first of their rows stays; NULL ids come last.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
        return docs.join(groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    numbered = written(docs.select("*", F.monotonically_increasing_id().alias("__row")), "numbered")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row").alias("__order")
    groups = simhash.near_duplicates(numbered.select(order, "text"), "__order", shingle_words=3, max_distance=2)
    first = groups.where(F.col("__order.__row") == F.col("component_id.__row")).select("__order.__row")
    return numbered.join(first, "__row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    hits = decontaminate.benchmark_hits(_whole_rows(docs), table(spark, data_dir, "benchmark"), "row")
    return hits.where(~F.col("contaminated")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask; all documents stay."""
    found = secrets.scan(_whole_rows(docs), fresh_dir(spark, "secret-ledger"), ["row"])
    text, some = F.col("row.text"), F.size("findings") > 0
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

    def part(begin: Column, length: Column) -> Column:
        return F.substring(text, (begin + 1).cast("int"), length.cast("int"))

    def mask(done: Column, span: Column) -> Column:
        gap = part(done["at"], span["start"] - done["at"])
        masked = F.struct(span["end"].alias("at"), F.concat(done["text"], gap, F.lit(MASK)).alias("text"))
        longer = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))
        return F.when(span["start"] >= done["at"], masked).otherwise(longer)

    whole = F.aggregate("findings", start, mask, lambda done: F.concat(done["text"], part(done["at"], F.length(text))))
    found = found.select("row", some.alias("some"), F.when(some, whole).otherwise(text).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("some"), F.length("text")).otherwise(F.col("row.n_chars"))}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) of every document, with the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = tokens.read_ranks(lines)
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    both = tokens.decode(tokens.encode(rows, ranks, "row"), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return both.select("row.*", F.col("decoded").cast("string").alias("text"), n_tokens, "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

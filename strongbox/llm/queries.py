"""The operators as jobs over a folder of Parquet tables, each ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongbox.llm import alignment, decontaminate, extraction, language_model, languages, licenses, pii, quality, rules, secrets, simhash, tokens
from strongbox.llm.common import table, written
from strongbox.llm.spans import joined
from strongbox.session import fresh_dir


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles are linked by two or fewer differing bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that lie in ten-word passages of benchmark items."""
    hits = decontaminate.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return hits.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; every fifth document by a hash of its id is held out of training."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(quality.fold("doc_id", 5) != 0)
    scores = quality.score(docs, quality.train(docs, labels))
    return scores.select(
        "doc_id", (quality.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every distinct text once for secrets, starting an empty ledger, and report them per document."""
    found = secrets.scan(table(spark, data_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")
    base = F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(_count("findings", k) for k in kinds),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document, with counts of the certain kinds."""
    found = pii.personal_data(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(_count("spans", k) for k in pii.CERTAIN),
        F.sha2(joined(F.filter("spans", lambda s: s["certain"])), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what rules look at in every document, and keep those that neither fixed nor learned rules reject."""
    stats = written(rules.statistics(table(spark, data_dir, "documents")), "text-statistics")
    learned = rules.learn(rules.cells(stats, table(spark, data_dir, "labels"), "doc_id", "quality"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    first = rules.verdict(learned)
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & first.isNull()).alias("kept"), first.alias("rule"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that its phrases and notices name."""
    found = licenses.license_labels(table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def token_ids(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode it again, and report digests of both."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = tokens.read_ranks(lines)
    both = tokens.decode(tokens.encode(table(spark, data_dir, "documents"), ranks), ranks)
    size = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return both.select("doc_id", size, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model; every tenth document by a hash of its id is held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = quality.fold("doc_id", 10) == 0
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    pages = table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return extraction.extract(pages, "page").select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def aligned_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Align two tokenizers' tokens of every document, and report how usual the links between them are."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    found = alignment.align(table(spark, data_dir, "documents"), *files, digest=True).documents
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document; every fourth one by a hash of its id is held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(quality.fold("doc_id", 4) == 2, F.lit(False))
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

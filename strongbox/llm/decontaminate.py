"""Finding benchmark passages in documents by a prefix-filtered set join."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.llm.common import alnum_words, rows, small, with_bytes, written

#: Windows sent to the tasks at once (about 100 MB); a larger benchmark is joined in several such blocks.
WINDOWS_PER_BLOCK = 500_000


def _windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Distinct ``window`` texts (words joined by spaces) with the ``items`` that hold them."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in rows(batches):
            found = [
                (k, b" ".join(words[i : i + size]).decode("utf-8", "replace"))
                for k, words in zip(keys.to_pylist(), map(alnum_words, texts))
                for i in range(max(1, len(words) - size + 1) if words else 0)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string())],
                ["item", "window"],
            )

    named = items.select(F.col(key).cast("string").alias("item"), text).where(F.col("item").isNotNull())
    pairs = with_bytes(named, "item", text).mapInArrow(split, "item string, window string")
    return pairs.groupBy("window").agg(F.collect_set("item").alias("items"))


def _frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each of the given words occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = shared.value, Counter()
        for _, texts in rows(batches):
            for text in texts:
                total.update(filter(wanted.__contains__, alnum_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"]
        )

    counts = docs.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


def _join_block(docs: DataFrame, block: list, state: T.StructType, last: bool) -> DataFrame:
    """Add the hits of one block of windows to each document's hits so far; the last block drops the texts."""
    windows = [(tuple(r["window"].encode().split(b" ")), tuple(r["items"])) for r in block]
    often = _frequencies(docs.select("key", "__text"), {w for words, _ in windows for w in words})
    prefixes: dict[bytes, list] = defaultdict(list)
    for words, items in windows:
        # A document holds the whole window only if it holds the rarest word, so that word is all of the prefix.
        at = min(range(len(words)), key=lambda i: (often.get(words[i], 0), words[i], i))
        prefixes[words[at]].append((at, list(words), items))
    shared = docs.sparkSession.sparkContext.broadcast(dict(prefixes))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in small(batches):
            texts, spans, found = (batch.column(i).to_pylist() for i in (1, 2, 3))
            lengths = []
            for i, text in enumerate(texts):
                words = alnum_words(text)
                lengths.append(len(words))
                for p in [p for p, word in enumerate(words) if word in table]:
                    for at, window, items in table[words[p]]:
                        start = p - at
                        if start >= 0 and start + len(window) <= len(words) and words[start : start + len(window)] == window:
                            spans[i].extend((start, start + len(window)))
                            found[i].extend(items)
                found[i] = sorted(set(found[i]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.nulls(len(texts), pa.binary()) if last else batch.column(1),
                    pa.array(spans, pa.list_(pa.int64())),
                    pa.array(found, pa.list_(pa.string())),
                    pa.array(lengths, pa.int64()),
                    pa.array(map(_covered, spans), pa.int64()),
                ],
                state.names,
            )

    return docs.mapInArrow(join, state)


def _covered(spans: list[int]) -> int:
    """Words inside any of the spans, given as start, end, start, end and so on."""
    covered = reach = 0
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        covered += max(0, end - max(start, reach))
        reach = max(reach, end)
    return covered


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted strings) and ``contaminated``.

    An item's windows are its runs of ``window`` words; a shorter item is one
    window. The words of each window are ordered by their frequency in all
    documents. As only whole windows count, its rarest word is the prefix that
    a document must hold: documents are joined on it, candidates whose window
    would leave the document are dropped by position and length, and the rest
    are compared word by word. Every document gives one row; NULL and empty
    texts have no words, items without words or without a key match nothing,
    and an empty benchmark hits nothing.
    """
    state = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("__text", T.BinaryType()),
            T.StructField("spans", T.ArrayType(T.LongType())),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
        ]
    )
    windows = written(_windows(items, item_key, item_text, window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // WINDOWS_PER_BLOCK))
    found = with_bytes(docs, key, text).toDF("key", "__text")
    for i in range(blocks):
        block = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i).collect()
        hits = found if i else found.withColumns(
            {"spans": F.array().cast("array<bigint>"), "items": F.array().cast("array<string>")}
        )
        found = _join_block(hits, block, state, last=i == blocks - 1)
        if i < blocks - 1:
            found = written(found, "benchmark-hits")

    return found.select(
        F.col("key").alias(key),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        "items",
        (F.col("n_hit") > 0).alias("contaminated"),
    )

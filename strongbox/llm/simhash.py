"""Near-duplicate detection by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.llm.common import rows, signed, spaced_words, with_bytes, written
from strongbox.llm.components import components

SEED = 42
#: Shingles hashed at once, which bounds memory for very long texts.
BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' hashes.

    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = spaced_words(text)
    if not words:
        return 0
    shingles = iter(map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))))
    total, ones = 0, np.zeros(64, np.int64)
    while block := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, BLOCK)]:
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for keys, texts in rows(batches):
        values = pa.array([signed(simhash(t, shingle_words)) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([keys, values], ["key", "fingerprint"])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (bigint) of every document; a NULL text has no words."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("fingerprint", T.LongType())])
    return with_bytes(docs, key, text).mapInArrow(partial(_fingerprints, shingle_words=shingle_words), schema)


def _tables(max_distance: int) -> list[tuple[int, int, int]]:
    """``half, flips, mask`` of each lookup table: fingerprints that agree on the bits of ``mask`` meet in it.

    Of two near fingerprints, one half differs in at most ``max_distance // 2`` bits: ``flips``. What is left
    for the other half is one bit less than the pieces that it is cut into, so one of them is equal.
    """
    tables = []
    for half in range(2):
        for flips in range(max_distance // 2 + 1):
            if half and max_distance - flips <= flips:
                continue  # Both halves differ by as much, so the first half's table has found the pair.
            pieces = max_distance - flips + 1
            cuts = [32 * i // pieces for i in range(pieces + 1)]
            for low, high in zip(cuts, cuts[1:]):
                tables.append((half, flips, 0xFFFFFFFF << 32 * half | ((1 << high) - (1 << low)) << 32 * (1 - half)))
    return tables


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every pair (``a``, ``b``) of distinct fingerprints at most ``max_distance`` (0 to 3) bits apart, once or more.

    Multi-index hashing: a fingerprint has two segments of 32 bits, each with
    tables of its own. The ball of radius one around a segment is enumerated and looked up,
    and the complete distance of what is found is verified inside the join. A
    table's key also holds a piece of the other segment, so that a segment
    that many fingerprints share is no hot key; 43 bits or more must agree for
    distances up to 2. A fingerprint has at most 2,080 others within 2 bits, so links grow with fingerprints.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    # Small rows that each become dozens: a fixed number of parts keeps them from being merged into a few tasks.
    # They are spread by a hash, as Spark drops a repartition by the column that they are grouped by already.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("fingerprint").distinct().repartition(parts, F.xxhash64("fingerprint"))
    tables = list(enumerate(_tables(max_distance)))
    own = [f"array(named_struct('slot', {slot}, 'value', fingerprint & {signed(mask)}L))" for slot, (_, _, mask) in tables]
    # Of two fingerprints that differ in a bit, the one without it asks for the other.
    ball = [
        f"transform(filter(sequence({32 * half}, {32 * half + 31}), i -> getbit(fingerprint, i) = 0), "
        f"i -> named_struct('slot', {slot}, 'value', (fingerprint | shiftleft(1L, i)) & {signed(mask)}L))"
        if flips else own[slot]
        for slot, (half, flips, mask) in tables
    ]
    none = "cast(array() as array<struct<slot:int,value:bigint>>)"
    stored = distinct.select(F.col("fingerprint").alias("b"), F.expr(f"inline(concat({', '.join([none, *own])}))"))
    asked = distinct.select(F.col("fingerprint").alias("a"), F.expr(f"inline(concat({', '.join([none, *ball])}))"))
    stored = stored.withColumnsRenamed({"slot": "__slot", "value": "__value"})
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    same = (F.col("slot") == F.col("__slot")) & (F.col("value") == F.col("__value"))
    return asked.join(stored, same & (distance > 0) & (distance <= max_distance)).select("a", "b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest key that a document reaches over links
    between fingerprints at most ``max_distance`` bits apart, itself included.
    Every input row gives one row; rows with equal texts share a component,
    texts without words among them; NULL keys are never a component id while
    another key is in the component. Other columns of ``docs`` are not read.
    """
    prints = written(fingerprints(docs, key, text, shingle_words), "fingerprints")
    groups = components(near_links(prints, max_distance))
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    grouped = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = written(grouped, "groups")
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = grouped.select("fingerprint", "component").join(lowest, "component").select(
        F.col("fingerprint").alias("__print"), "component_id"
    )
    ids = written(ids, "component-ids")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(ids, F.col("fingerprint") == F.col("__print")).select(
        F.col("key").alias(key), hexed.alias("fingerprint"), "component_id"
    )

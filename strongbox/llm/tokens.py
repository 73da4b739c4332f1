"""Byte-level BPE encoding that encodes each distinct word once, and decoding."""

from __future__ import annotations

import base64
import pickle
import zlib
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strongbox.llm.common import rows, signed, small, with_bytes

#: How text is cut into words before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A chunk of documents ends with the document that reaches so many words.
CHUNK_WORDS = 3_000_000
#: Parts into which all words are dealt by their hash; a part is encoded by one task.
PARTS = 256
#: Encoded words that a task remembers; beyond that it starts anew.
REMEMBERED = 500_000


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Tokens and ranks from lines that hold a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _pack(value: Any) -> bytes:
    return zstandard.compress(pickle.dumps(value, pickle.HIGHEST_PROTOCOL), 3)


def _unpack(packed: bytes) -> Any:
    return pickle.loads(zstandard.decompress(packed))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list[int], np.ndarray, list[str]]]:
    """Id, keys, words per document, each word's place in the list of distinct words, and that list.

    The id is a checksum of the keys and contents, so both readings of the
    documents agree on it, chunks with equal ids are equal, and copies of a text
    under different keys stay in chunks of their own.
    """
    find = regex.compile(PATTERN).findall
    keys: list = []
    counts: list[int] = []
    places: list[np.ndarray] = []
    index: dict[str, int] = {}

    def chunk() -> tuple:
        flat = np.concatenate([*places, np.zeros(0, np.int32)])
        words = list(index)
        check = xxhash.xxh64(flat.tobytes())
        for part in (words, counts, keys):
            check.update(repr(part).encode())
        return signed(check.intdigest()), keys, counts, flat, words

    total = 0
    for batch_keys, texts in rows(batches):
        for key, text in zip(batch_keys.to_pylist(), texts):
            found = [index.setdefault(w, len(index)) for w in find(text.decode("utf-8", "replace"))]
            keys.append(key)
            counts.append(len(found))
            places.append(np.array(found, np.int32))
            total += len(found)
            if total >= CHUNK_WORDS:
                yield chunk()
                keys, counts, places, index, total = [], [], [], {}, 0
    if keys:
        yield chunk()


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, keys, counts, places, _ in _chunks(batches):
        yield pa.RecordBatch.from_pydict({"chunk": [chunk], "part": pa.array([-1], pa.int32()), "packed": [_pack((keys, counts, places))]})


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, _, _, _, words in _chunks(batches):
        parts: list[tuple[list[int], list[str]]] = [([], []) for _ in range(PARTS)]
        for i, word in enumerate(words):
            at, own = parts[zlib.crc32(word.encode()) % PARTS]
            at.append(i)
            own.append(word)
        packed = [(p, _pack((np.array(at, np.int32), own))) for p, (at, own) in enumerate(parts) if own]
        yield pa.RecordBatch.from_pydict(
            {"chunk": [chunk] * len(packed), "part": pa.array([p for p, _ in packed], pa.int32()), "packed": [x for _, x in packed]}
        )


PACKED = "chunk bigint, part int, packed binary"


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of every document: token ids as little-endian unsigned 32-bit integers.

    Documents are cut into words. Each distinct word of a large chunk of
    documents is sent once, by its hash, to the task that encodes it, so a word
    is encoded once however often it occurs. Its ids go back to the chunks that
    hold it and are put in place there. What is shuffled are distinct words and
    packed positions, not a row for every word, and no word is hot. Special
    tokens are ordinary text. A NULL text is an empty one; every row gives one
    row, repeated ones too.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        known: dict[str, list[int]] = {}
        for batch in batches:
            out = []
            for packed in batch.column(2).to_pylist():
                at, words = _unpack(packed)
                for word in words:
                    if word not in known:
                        known[word] = encoder.encode_ordinary(word)
                found = [known[w] for w in words]
                ids = np.array([i for x in found for i in x], np.uint32)
                out.append(_pack((at, np.array(list(map(len, found)), np.int32), ids)))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["chunk", "part", "packed"])

    key_type = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("ids", T.BinaryType())])
    arrow_key = pa.field(key, _arrow_type(docs, key))

    def assemble(chunk: pa.Table) -> pa.Table:
        parts = dict(zip(chunk["part"].to_pylist(), chunk["packed"].to_pylist()))
        if list(parts) == [-1] and _unpack(parts[-1])[2].size or -1 not in parts:
            raise RuntimeError("a chunk of documents changed between two readings")
        words = [_unpack(x) for p, x in parts.items() if p >= 0]
        at = np.concatenate([np.zeros(0, np.int32), *(w[0] for w in words)])
        lengths = np.concatenate([np.zeros(0, np.int32), *(w[1] for w in words)])
        ids = np.concatenate([np.zeros(0, np.uint32), *(w[2] for w in words)])
        start, length = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        start[at] = np.cumsum(lengths) - lengths
        length[at] = lengths
        out = []
        for p, packed in zip(chunk["part"].to_pylist(), chunk["packed"].to_pylist()):
            if p >= 0:
                continue
            keys, counts, places = _unpack(packed)
            ends = np.cumsum(counts)
            for i in range(0, len(keys), 500):
                found = []
                for n, end in zip(counts[i : i + 500], ends[i : i + 500]):
                    own = places[end - n : end]
                    size = length[own]
                    shift = np.repeat(start[own] - (np.cumsum(size) - size), size)
                    found.append(ids[shift + np.arange(len(shift))].astype("<u4").tobytes())
                out.append(pa.RecordBatch.from_arrays([pa.array(keys[i : i + 500], arrow_key.type), pa.array(found, pa.binary())], [key, "ids"]))
        return pa.Table.from_batches(out, pa.schema([arrow_key, ("ids", pa.binary())]))

    body = with_bytes(docs, key, text)
    encoded = body.mapInArrow(_words, PACKED).repartition("part").mapInArrow(encode_words, PACKED)
    return body.mapInArrow(_places, PACKED).unionAll(encoded).groupBy("chunk").applyInArrow(assemble, schema)


def _arrow_type(docs: DataFrame, key: str) -> pa.DataType:
    return docs.select(key).limit(0).toArrow().schema.field(0).type


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its token ids stand for; NULL ids give NULL."""
    shared = tokens.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})
    schema = T.StructType([*tokens.schema, T.StructField("decoded", T.BinaryType())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value.__getitem__
        for batch in small(batches):
            found = [None if x is None else b"".join(map(of, np.frombuffer(x, "<u4").tolist())) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(join, schema)

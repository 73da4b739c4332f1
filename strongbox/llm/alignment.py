"""Aligning the tokens of two tokenizers on the same texts.

Both tokenizers report which characters a token covers. Where a token covers
whole characters, its span says in which byte it ends; where several tokens
share a character (parts of a multibyte character, single bytes of one that the
vocabulary lacks), their decoded bytes are counted. Bytes at which a token of
either tokenizer ends cut the text into groups of tokens that stand for each
other, and the last tokens of a group are linked. How often an id pair is linked
in the whole corpus tells which translations of a token are usual.

A space or line feed after a visible character always starts a new token in both
vocabularies (this is checked when they are read), so a text is cut there, and a
task encodes each distinct piece once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.llm.common import rows, with_bytes, written

#: A chunk of documents ends with the document that reaches so many pieces.
CHUNK_PIECES = 1_000_000
#: Encoded pieces that a task remembers; beyond that it starts anew with the next chunk.
REMEMBERED = 600_000

#: A text is cut before every space or line feed that follows a visible character, but for a single space at its end.
PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*(?: \Z)?|\s+")


def byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable Latin-1 characters stand for themselves, others follow from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoders:
    """Both tokenizers, read from the bytes of a ``tokenizers`` file and a ``sentencepiece`` model."""

    def __init__(self, first: bytes, second: bytes):
        self.first = tokenizers.Tokenizer.from_buffer(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        of = byte_of_character()
        known = self.first.get_vocab()
        self.first_bytes = {i: bytes(of[c] for c in token) if all(c in of for c in token) else token.encode() for token, i in known.items()}
        names = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = dict(enumerate(
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ))
        tokens = (token.decode("utf-8", "replace") for token in [*self.first_bytes.values(), *self.second_bytes.values()])
        feeds = (token for i, token in self.second_bytes.items() if not self.second.is_byte(i) and b"\n" in token)
        self.cuts = not any(map(re.compile(r"\S[ \n]").search, tokens)) and not any(feeds)
        self.sizes = [np.array([len(of.get(i, b"")) for i in range(max(of) + 1)]) for of in (self.first_bytes, self.second_bytes)]
        self.names = np.array([str(i) for i in range(max(map(len, self.sizes)))], object)

    def spans(self, text: str) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids, and the bytes of ``text`` that each token covers; several can share a character."""
        first = self.first.encode(text, add_special_tokens=False)
        width = np.frombuffer(text.encode("utf-32-le"), "<u4")
        at = np.cumsum(np.concatenate([[0], 1 + (width > 0x7F) + (width > 0x7FF) + (width > 0xFFFF)]))
        spans = at[np.array(first.offsets, np.int64).reshape(-1, 2)]
        # The second tokenizer adds a space: the text's own, or one before a line feed, which is a token apart.
        own = text[0] == " "
        second = np.array([(p.id, p.end) for p in self.second.encode(text[own:], return_type="proto").pieces][not own :], np.int64).reshape(-1, 2)
        end = second[:, 1] + own
        return (np.array(first.ids, np.int64), spans), (second[:, 0], np.stack([np.append(0, end)[: len(end)], end], 1))

    def aligned(self, found: list[str]) -> tuple[np.ndarray, list[str | None], np.ndarray, np.ndarray]:
        """Aligns pieces that each begin with a space or line feed and end in a visible character; one piece may be any text.

        Returns their tokens of both kinds and groups (a row each), the groups'
        text (None for a piece that a tokenizer changes), the links' piece, and
        their id pairs.
        """
        text = "".join(found)
        wanted = [p.encode() for p in found]
        begin = np.cumsum([0, *map(len, wanted)])
        right, sides = np.ones(len(found), bool), []
        for (ids, spans), of, size in zip(self.spans(text), (self.first_bytes, self.second_bytes), self.sizes):
            piece = np.searchsorted(begin, spans[:, 0], "right") - 1
            parts, length = [of[i] for i in ids.tolist()], size[ids]
            if b"".join(parts) != text.encode() or (np.bincount(piece, length, len(found)) != np.diff(begin)).any():
                own: list[list[bytes]] = [[] for _ in found]
                for part, number in zip(parts, piece.tolist()):
                    own[number].append(part)
                right &= [b"".join(x) == w for x, w in zip(own, wanted)]
            # Spans are the coarse cuts. A token that is as long as its span ends with it; one that is part of a character is counted.
            before = np.cumsum(length) - length
            counted = begin[piece] + before - before[np.searchsorted(piece, piece)] + length
            sides.append((ids, np.where(spans[:, 1] - spans[:, 0] == length, spans[:, 1], counted), piece))
        (a, end_a, piece_a), (b, end_b, piece_b) = (tuple(x[right[side[2]]] for x in side) for side in sides)
        shared, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        group = np.concatenate([np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)])
        kind = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((kind, group))
        group, kind, piece = group[order], kind[order], np.concatenate([piece_a, piece_b])[order]
        last, new_group, new_kind = (np.append(x[1:] != x[:-1], True)[: len(x)] for x in (piece, group, kind))
        marks = np.array([",", "|", ";", "\n"], object)[np.where(last, 3, np.where(new_group, 2, new_kind))]
        joined = np.stack([self.names[np.concatenate([a, b])[order]], marks], 1).ravel()
        texts = iter("".join(joined.tolist()).split("\n"))
        owner = piece_a[at_a]
        counts = np.stack([np.bincount(x, minlength=len(found)) for x in (piece_a, piece_b, owner)])
        return counts, [next(texts) if ok else None for ok in right], owner, a[at_a] << 32 | b[at_b]


class Known:
    """Pieces that a task has met, each with its number; what is known of them lies in arrays by that number."""

    def __init__(self, encoders: Encoders):
        self.encoders = encoders
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = np.zeros((3, 0), np.int64)
        self.links = np.zeros((2, 0), np.int64)

    def add(self, found: list[str]) -> None:
        counts, links = [self.counts], [self.links]
        together = [p for p in found if self.encoders.cuts and not p[-1].isspace()]
        apart = [[p] for p in found if not self.encoders.cuts or p[-1].isspace()]
        for own in [together[i : i + 2000] for i in range(0, len(together), 2000)] + apart:
            first = len(self.numbers)
            self.numbers.update(zip(own, range(first, first + len(own))))
            sums, texts, piece, pairs = self.encoders.aligned(own)
            counts.append(sums)
            links.append(np.stack([piece + first, pairs]))
            self.groups += texts
        self.counts, self.links = np.concatenate(counts, 1), np.concatenate(links, 1)


#: Of a document: its counts, and its pieces by their number in the chunk. Of a chunk, in a row without counts: its distinct
#: id pairs (first id << 32 | second id) with their number, and which pieces hold which of them.
FOUND = "chunk bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, pieces binary, pairs array<bigint>, counts array<bigint>, places binary"


def _chunks(batches: Iterator[pa.RecordBatch], encoders: Encoders, digest: bool, key: pa.Field) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        key, ("chunk", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
        ("pieces", pa.binary()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("places", pa.binary()),
    ])
    known = Known(encoders)
    number = TaskContext.get().partitionId() << 32
    used = np.zeros(0, np.int64)

    def summary() -> pa.RecordBatch:
        piece, pair = known.links[:, np.append(used, np.zeros(len(known.numbers), np.int64))[known.links[0]] > 0]
        pairs, at = np.unique(pair, return_inverse=True)
        counts = np.bincount(at, used[piece], len(pairs)).astype(np.int64)
        places = np.stack([piece, at]).astype("<i4").tobytes()
        return pa.RecordBatch.from_pylist([{"chunk": number, "pairs": pairs, "counts": counts, "places": places}], schema)

    for keys, texts in rows(batches):
        decoded = [t.decode("utf-8", "replace") for t in texts]
        cut = [(PIECE.findall(" " + t) if encoders.cuts else [" " + t]) if t else [] for t in decoded]
        known.add(list({p for own in cut for p in own if p not in known.numbers}))
        out, kept = [], [np.zeros(0, np.int64)]
        for own_key, own in zip(keys.to_pylist(), cut):
            own = [known.numbers[p] for p in own]
            parts = [known.groups[i] for i in own]
            row = {key.name: own_key, "chunk": number, "n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "pieces": b""}
            if own and None not in parts:
                text = ";".join(parts)
                kept.append(np.array(own))
                row |= dict(zip(("n_a", "n_b", "n_groups"), known.counts[:, own].sum(1).tolist()))
                row |= {"groups": hashlib.sha256(text.encode()).hexdigest() if digest else text, "pieces": kept[-1].astype("<i4").tobytes()}
            out.append(row)
        yield pa.RecordBatch.from_pylist(out, schema)
        more = np.bincount(np.concatenate(kept), minlength=len(used))
        more[: len(used)] += used
        used = more
        if used.sum() >= CHUNK_PIECES:
            yield summary()
            number, used = number + 1, np.zeros(0, np.int64)
            if len(known.numbers) > REMEMBERED:
                known = Known(encoders)
    yield summary()


@dataclass
class Alignment:
    """``documents``: per document its counts and groups; ``pairs``: linked ids ``a`` and ``b`` with their number ``n`` and whether it is ``b``'s highest."""

    documents: DataFrame
    pairs: DataFrame


def align(docs: DataFrame, first: bytes, second: bytes, key: str = "doc_id", text: str = "text", digest: bool = False) -> Alignment:
    """Aligns the tokens of a byte-level tokenizer and a sentencepiece model, both given as their file's bytes.

    ``documents`` has ``key``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent one of its second id, ties
    included), ``count_sum`` (the corpus-wide number of each link's pair, summed up)
    and ``groups`` (ids of both, as ``a1,a2|b1;a3|b2,b3``), or its SHA-256 with
    ``digest``. The first tokenizer reads the text after a space, as the second one
    does by itself; special tokens are ordinary text. A NULL or empty text, and
    one that either tokenizer changes, has no tokens: zeros and empty groups.
    Every row gives one row, also where keys repeat or are NULL.

    Texts are encoded once and stored in chunks. Only the distinct id pairs of a
    chunk are shuffled to be counted and return to it, so no pair is hot.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((first, second))
    body = with_bytes(docs.select(F.col(key).alias("__key"), text), "__key", text)
    arrow_key = pa.field("__key", body.select("__key").limit(0).toArrow().schema.field(0).type)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chunks(batches, Encoders(*shared.value), digest, arrow_key)

    columns = T.StructType([body.schema["__key"], *T._parse_datatype_string(FOUND)])
    stored = written(body.mapInArrow(encode, columns), "aligned-texts")
    held = stored.where(F.col("pairs").isNotNull()).select(F.col("chunk").alias("__chunk"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "own"))
    held = held.select("__chunk", "at", F.col("own.pairs").alias("pair"), F.col("own.counts").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # At most one row for each id of the second vocabulary.
    highest = F.broadcast(totals.groupBy("b").agg(F.max("n").alias("highest")))
    graded = written(totals.join(highest, "b").select("pair", F.shiftright("pair", 32).alias("a"), "b", "n", (F.col("n") == F.col("highest")).alias("best")), "id-pairs")

    counts = ["n_a", "n_b", "n_groups"]
    known = [*counts, "groups"]
    schema = T.StructType([body.schema["__key"], *(columns[c] for c in known), *(T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum"))])

    def total(left: pa.Table, right: pa.Table) -> pa.Table:
        is_chunk = np.array(left["places"].is_valid())
        piece, at = np.frombuffer(left["places"][int(is_chunk.argmax())].as_py(), "<i4").reshape(2, -1)
        values = np.zeros((3, len(right)), np.int64)
        values[:, np.array(right["at"])] = np.ones(len(right)), np.array(right["best"]), np.array(right["n"])
        size = int(piece.max(initial=-1)) + 1
        per_piece = [np.bincount(piece, v[at], size).astype(np.int64) for v in values]
        texts = left.filter(pa.array(~is_chunk))
        own = [np.frombuffer(x, "<i4") for x in texts["pieces"].to_pylist()]
        out = texts.select(["__key", *known])
        for name, sums in zip(("n_links", "n_best", "count_sum"), per_piece):
            out = out.append_column(name, pa.array([int(sums[x].sum()) for x in own], pa.int64()))
        return out

    back = held.join(graded.select("pair", F.col("n").alias("total"), "best"), "pair").select("__chunk", "at", F.col("total").alias("n"), "best")
    texts = stored.select("__key", "chunk", *known, "pieces", "places")
    summed = texts.groupBy("chunk").cogroup(back.groupBy("__chunk")).applyInArrow(total, schema)
    return Alignment(summed.withColumnRenamed("__key", key), graded.drop("pair"))

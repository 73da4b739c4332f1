"""Bigram language model whose counts live in a log-frequency Bloom filter."""

from __future__ import annotations

import atexit
import os
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.llm.common import rows, spaced_words, with_bytes, written

#: Stands for the end of a text; no word is empty.
END = b""
#: N-grams are dealt by their highest bits to so many parts, which are counted apart.
PARTS = 512
#: The filter consists of slices of so many bits. It has ROOM bits for each one that is set, so that about one in a
#: hundred n-grams never seen is taken for one that was.
SLICE_BITS, PROBES, ROOM = 1 << 16, 3, 4
#: Bytes of the largest filter that every task holds in memory. A larger one is a file on each machine, which its tasks share.
IN_MEMORY = 128 << 20
#: The most frequent words, whose exact counts are sent to every task; counts of all others are joined.
FREQUENT = 200_000
#: Distinct words a task remembers, and tokens counted at once.
REMEMBERED, AT_ONCE = 500_000, 4_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def pair_hashes(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """40-bit hashes of bigrams from their words' hashes."""
    return _mix(words + np.uint64(3) * _mix(before)) >> np.uint64(24)


def word_hashes(words: np.ndarray) -> np.ndarray:
    return _mix(words) >> np.uint64(24)


def _slice(grams: np.ndarray, slices: int) -> np.ndarray:
    """Each n-gram's slice; n-grams in ascending order go through the slices one by one."""
    return grams * np.uint64(slices) >> np.uint64(40)


def _mixed(grams: np.ndarray, level: int) -> np.ndarray:
    """The hash from which the probes of a level take their places in a slice."""
    return _mix(grams + np.uint64(level << 40))


def _place(mixed: np.ndarray, probe: int) -> np.ndarray:
    return mixed >> np.uint64(20 * probe) & np.uint64(SLICE_BITS - 1)


def levels(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Level of each n-gram's count, 0 for one never seen: level after level is probed until one is missing."""
    grams, back = np.unique(grams, return_inverse=True)
    starts = _slice(grams, len(bits) * 8 // SLICE_BITS) * np.uint64(SLICE_BITS)
    found = np.zeros(len(grams), np.int64)
    left, level = np.arange(len(grams)), 1
    while len(left) and level < 60:
        start, mixed = starts[left], _mixed(grams[left], level)
        for probe in range(PROBES):
            at = start + _place(mixed, probe)
            hit = bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
            left, start, mixed = left[hit], start[hit], mixed[hit]
        found[left] = level
        level += 1
    return found[back]


def _typical(level: np.ndarray) -> np.ndarray:
    """A count in the middle of each level: 0 and 1 are exact, level 2 holds 2 and 3, level 3 holds 4 to 7."""
    return np.where(level > 1, 0.7 * 2.0**level, level)


class Words(dict):
    """Numbers the distinct words that a task has met; ``order`` lists them and ``hashes`` has the hash of each."""

    def __init__(self) -> None:
        self.order: list[bytes] = []
        self.hashes = np.zeros(0, np.uint64)
        self.cleared = 0

    def __missing__(self, word: bytes) -> int:
        self.order.append(word)
        number = self[word] = len(self.order) - 1
        return number

    def number(self, texts: list[list[bytes]]) -> np.ndarray:
        """The numbers of all words, with one end after each text."""
        if len(self) > REMEMBERED:
            self.clear()
            self.order, self.hashes, self.cleared = [], self.hashes[:0], self.cleared + 1
        out = np.fromiter(map(self.__getitem__, chain.from_iterable((*words, END) for words in texts)), np.int64)
        new = self.order[len(self.hashes) :]
        self.hashes = np.append(self.hashes, np.array([xxhash.xxh64_intdigest(w) for w in new], np.uint64))
        return out


def _before(hashes: np.ndarray, texts: list[list[bytes]]) -> np.ndarray:
    """The hash of the word before each token; texts begin after an end."""
    out = np.roll(hashes, 1)
    out[np.cumsum([0, *(len(words) + 1 for words in texts[:-1])])] = xxhash.xxh64_intdigest(END)
    return out


def _batches(texts: list[bytes], tokens: int) -> Iterator[list[list[bytes]]]:
    """Texts as words, so many tokens at once or one text."""
    held: list[list[bytes]] = []
    size = 0
    for text in texts:
        held.append(spaced_words(text))
        size += len(held[-1]) + 1
        if size >= tokens:
            yield held
            held, size = [], 0
    if held:
        yield held


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for _, texts in rows(batches):
        for text in texts:
            counts.update(spaced_words(text))
            counts[END] += 1
            if len(counts) > REMEMBERED:
                yield batch(counts)
                counts = Counter()
    yield batch(counts)


def _grams(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [_slice(grams, PARTS).astype(np.int32), grams.astype(np.int64), counts.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "gram", "n"])


def _word_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in batch.column(0).to_pylist()], np.uint64)
        yield _grams(word_hashes(hashes), batch.column(1).to_numpy())


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        for i in range(0, len(grams), 100_000):
            yield _grams(grams[i : i + 100_000], counts[i : i + 100_000])

    words, held, size = Words(), [], 0
    for _, texts in rows(batches):
        for part in _batches(texts, 100_000):
            numbers = words.number(part)
            hashes = words.hashes[numbers]
            held.append(pair_hashes(hashes, _before(hashes, part)))
            size += len(numbers)
            if size >= AT_ONCE:
                yield from counted(held)
                held, size = [], 0
    yield from counted(held)


def _filler(slices: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sets the bits of n-grams and their levels; a slice may come in several parts, to be joined by or."""

    def filled(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        grams, top = (np.concatenate(column) for column in zip(*held))
        order = np.argsort(grams)
        grams, top = grams[order], top[order]
        for s, start, end in zip(*_runs(_slice(grams, slices))):
            own, highest, bits = grams[start:end], top[start:end], np.zeros(SLICE_BITS, bool)
            for level in range(1, int(highest.max()) + 1):
                mixed = _mixed(own[highest >= level], level)
                for probe in range(PROBES):
                    bits[_place(mixed, probe)] = True
            packed = np.packbits(bits, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([packed], pa.binary())], ["slice", "bits"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy().astype(np.uint64), batch.column(1).to_numpy()))
            size += batch.num_rows
            if size >= AT_ONCE:
                yield from filled(held)
                held, size = [], 0
        if size:
            yield from filled(held)

    return fill


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct value of a sorted array with the start and end of its run."""
    distinct, starts = np.unique(values, return_index=True)
    return distinct, starts, np.append(starts[1:], len(values)).astype(np.int64)


@dataclass
class Model:
    """The filter, in memory or mapped from a file, exact counts of frequent words, the table of all counts, and totals over training tokens."""

    bits: np.ndarray
    frequent: dict[bytes, int]
    counts: DataFrame
    tokens: int
    distinct: int

    @property
    def space(self) -> float:
        """Denominator of a word's smoothed share of all tokens."""
        return self.tokens + 0.1 * (self.distinct + 1)


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count all words and bigrams of ``docs``, NULL texts as empty ones.

    A count enters the filter as one more than its whole binary logarithm, as
    one entry per level, so what occurs once differs from what never does. The filter
    grows with the number of entries, so its answers are as good for any corpus.
    """
    body = with_bytes(docs, text, text).select(F.lit(0).alias("key"), "__text")
    counts = body.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counts, "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))

    shape = "part int, gram bigint, n bigint"
    grams = body.mapInArrow(_count_pairs, shape).unionAll(counts.mapInArrow(_word_grams, shape))
    sums = grams.repartition("part").groupBy("part", "gram").agg(F.sum("n").alias("n"))
    leveled = written(sums.select("gram", (1 + F.floor(F.log2("n") + 1e-9)).cast("int").alias("level")), "gram-levels")
    entries = leveled.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0]
    return Model(_filter(leveled, entries), frequent, counts, tokens, distinct)


def _filter(leveled: DataFrame, entries: int) -> np.ndarray:
    """The filter's bytes, as many as so many entries need; a large filter is built in a file, slice by slice."""
    slices = max(1, -(-entries * PROBES * ROOM // SLICE_BITS))
    parts = leveled.mapInArrow(_filler(slices), "slice int, bits binary")
    if slices * SLICE_BITS // 8 <= IN_MEMORY:
        bits, found = np.zeros(slices * SLICE_BITS // 8, np.uint8), parts.collect()
    else:
        handle, path = tempfile.mkstemp(prefix="ngram-filter-")
        os.close(handle)
        atexit.register(os.unlink, path)
        bits, found = np.memmap(path, np.uint8, "w+", shape=slices * SLICE_BITS // 8), written(parts, "filter-slices").toLocalIterator()
    by_slice = bits.reshape(slices, -1)
    for r in found:
        by_slice[r["slice"]] |= np.frombuffer(r["bits"], np.uint8)
    return bits


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", trust: float = 500.0) -> DataFrame:
    """Log10 probabilities of every text, which are never above 0.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``base_score`` from exact word counts, and ``score``, in
    which a word's share after the word before it is smoothed with its overall
    share, which counts as ``trust`` observations. ``score`` only uses the
    filter. Words beyond the frequent ones are joined with the table of counts
    for ``base_score``; as they are rare, no key of that join is hot.
    """
    context = docs.sparkSession.sparkContext
    shared_words, space = context.broadcast(model.frequent), model.space
    if isinstance(model.bits, np.memmap):
        model.bits.flush()
        context.addFile(str(model.bits.filename))
        name = os.path.basename(model.bits.filename)

        def the_filter() -> np.ndarray:
            return np.memmap(SparkFiles.get(name), np.uint8, "r")
    else:
        shared_bits = context.broadcast(model.bits)

        def the_filter() -> np.ndarray:
            return shared_bits.value

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, frequent, words = the_filter(), shared_words.value, Words()
        exact, seen, cleared = np.zeros(0), np.zeros(0), 0
        for keys, texts in rows(batches):
            done = 0
            for part in _batches(texts, 100_000):
                numbers = words.number(part)
                if cleared != words.cleared:
                    exact, seen, cleared = exact[:0], seen[:0], words.cleared
                new = words.order[len(seen) :]
                exact = np.append(exact, [np.log10(frequent[w] + 0.1) if w in frequent else np.nan for w in new])
                seen = np.append(seen, _typical(levels(bits, word_hashes(words.hashes[len(seen) :]))))

                hashes = words.hashes[numbers]
                starts = np.cumsum([0, *(len(w) + 1 for w in part[:-1])])
                before = np.roll(seen[numbers], 1)
                before[starts] = seen[words[END]]
                pairs = _typical(levels(bits, pair_hashes(hashes, _before(hashes, part))))
                pairs = np.minimum(pairs, np.minimum(before, seen[numbers]))
                chance = (pairs + trust * (seen[numbers] + 0.1) / space) / (before + trust)
                logs = exact[numbers]
                rare = np.isnan(logs)
                ends = np.cumsum(np.add.reduceat(rare, starts, dtype=np.int32))
                others = pa.array([words.order[n] for n in numbers[rare]], pa.binary())
                sizes = np.diff([*starts, len(numbers)])
                yield pa.RecordBatch.from_arrays(
                    [
                        keys[done : done + len(part)],
                        pa.array(sizes),
                        pa.array(np.add.reduceat(~rare, starts, dtype=np.int64)),
                        pa.array(np.add.reduceat(np.where(rare, 0, logs), starts)),
                        pa.array(np.add.reduceat(np.log10(np.minimum(chance, 1)), starts)),
                        pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), others),
                    ],
                    schema.names,
                )
                done += len(part)

    fields = {"key": docs.schema[key].dataType, "n_tokens": T.LongType(), "known": T.LongType(), "logs": T.DoubleType(), "score": T.DoubleType(), "others": T.ArrayType(T.BinaryType())}
    schema = T.StructType([T.StructField(n, t) for n, t in fields.items()])
    scored = with_bytes(docs, key, text).mapInArrow(apply, schema)
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("others").alias("word")).join(model.counts, "word", "left")
    rare = rare.groupBy(F.col("row").alias("__row")).agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_logs"), F.count("n").alias("more_known")
    )

    def plus(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(b, F.lit(0))

    return scored.join(rare, F.col("row") == F.col("__row"), "left").select(
        F.col("key").alias(key),
        "n_tokens",
        plus("known", "more_known").alias("n_known"),
        (plus("logs", "more_logs") - F.col("n_tokens") * F.log10(F.lit(space))).alias("base_score"),
        "score",
    )

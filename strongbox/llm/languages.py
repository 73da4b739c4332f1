"""Language identification by cross-parsing: which language's sample spells a text in the fewest phrases.

A phrase is the longest piece of the text, from where the last one ended, that
occurs somewhere in a language's sample. The suffix automaton of the sample
finds it by following one transition per letter; where there is none, the
phrase ends and the next one begins. The number of phrases times the logarithm
of the sample's length estimates the text's length in bits, given the language.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.llm.common import rows, with_bytes

#: At most so many labelled texts are sampled per language, and so many characters of each, from a place drawn by its hash.
SAMPLED_TEXTS = 64
SAMPLED_CHARACTERS = 1000
#: The most frequent letters have symbols of their own; the others share one.
LETTERS = 250
#: Texts are parsed in blocks of so many characters, all blocks of a batch at once; a phrase ends with its block.
BLOCK = 512

NOTHING, GAP, RARE = 0, 1, 2
NEW_PHRASE = 1 << 30
UNKNOWN = "und"


@dataclass
class Model:
    """``symbols`` by code point, and for all languages together the transition by state and symbol."""

    languages: list[str]
    symbols: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


def samples(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, sample``: parts of up to ``SAMPLED_TEXTS`` different texts of each language.

    The texts are dealt into slots by their hash, and the smallest hash of a slot
    is taken, so frequent copies of a text are not sampled more often.
    """
    place = F.xxhash64(text)
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"), place.alias("place"))
    labelled = labelled.withColumn("slot", F.pmod("place", F.lit(SAMPLED_TEXTS)))
    # At most SAMPLED_TEXTS rows per language, as many as the model has samples.
    chosen = F.broadcast(labelled.groupBy("lang", "slot").agg(F.min("place").alias("place")))
    first = F.pmod(F.shiftright("place", 8), F.greatest(F.length("text") - SAMPLED_CHARACTERS, F.lit(0)) + 1) + 1
    part = F.substring("text", first.cast("int"), F.lit(SAMPLED_CHARACTERS)).alias("sample")
    return labelled.join(chosen, ["lang", "slot", "place"], "left_semi").select("lang", "slot", part).dropDuplicates(["lang", "slot"]).drop("slot")


def automaton(word: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every piece of ``word``; state 0 is the start."""
    follow: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in word:
        new, at = len(follow), last
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = follow[at][symbol]
            if longest[target] != longest[at] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return follow


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learns every language that ``lang`` names from a bounded sample of its texts; NULL labels and texts are left out."""
    parts: dict[str, list[str]] = {}
    for row in samples(docs, text, lang).collect():
        parts.setdefault(row["lang"], []).append(row["sample"])
    languages = sorted(parts)
    frequent = Counter(c for own in parts.values() for part in own for c in part.lower() if c.isalpha()).most_common(LETTERS)
    known = {c: RARE + 1 + i for i, (c, _) in enumerate(frequent)}
    symbols = np.full(0x110000, GAP, np.int64)
    for code in range(len(symbols)):
        if (c := chr(code)).isalpha():
            symbols[code] = known.get(c, 0) or known.get(c.lower(), RARE)
    width = RARE + 1 + len(known)
    tables, starts, bits, size = [], [], [], 0
    for language in languages:
        word = [s for part in sorted(parts[language]) for s in [*_symbols(part, symbols).tolist(), GAP]]
        follow = automaton(word)
        # What a state cannot read begins a new phrase; what the sample lacks is one of its own, after which
        # the last state is reached, where every phrase begins anew, as at the start of a text.
        follow.append({})
        table = np.full((len(follow), width), NEW_PHRASE | len(follow) - 1, np.int64)
        for symbol, state in follow[0].items():
            table[:, symbol] = NEW_PHRASE | state
        for state, own in enumerate(follow):
            table[state, list(own)] = list(own.values())
        table[:, NOTHING] = np.arange(len(follow))
        tables.append(table + size)
        size += len(follow)
        starts.append(size - 1)
        bits.append(math.log2(len(word) + 1))
    steps = np.concatenate([np.zeros((0, width), np.int64), *tables]).astype(np.int32)
    return Model(languages, symbols.astype(np.uint8), steps, np.array(starts, np.int32), np.array(bits))


def _symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    return symbols[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]


def phrases(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """How many phrases each text, given as symbols, needs in each language."""
    blocks = [-(-len(t) // BLOCK) for t in texts]
    padded = np.zeros((sum(blocks), BLOCK), np.uint8)
    at = 0
    for text, n in zip(texts, blocks):
        padded[at : at + n].reshape(-1)[: len(text)] = text
        at += n
    flat, width = model.steps.reshape(-1), model.steps.shape[1]
    state = np.repeat(model.starts[:, None], len(padded), 1)
    found = np.zeros(state.shape, np.int64)
    for column in np.ascontiguousarray(padded.T):
        state = flat[state.astype(np.int64) * width + column]
        found += state >= NEW_PHRASE
        state &= NEW_PHRASE - 1
    ends = np.cumsum([0, *blocks])
    total = np.concatenate([np.zeros((len(found), 1), np.int64), np.cumsum(found, 1)], 1)
    return (total[:, ends[1:]] - total[:, ends[:-1]]).T


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row.

    ``score`` says how much shorter the text is in its language than in the next
    one: 0.5 means not at all (the first language by name is taken), 1 that no
    other is known. A text that is NULL or has no letter, and every text if no
    language was learned, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    body = with_bytes(docs.select(F.col(key).alias("__key"), text), "__key", text)
    schema = T.StructType([body.schema["__key"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for keys, texts in rows(batches):
            read = [_symbols(t.decode("utf-8", "replace"), model.symbols) for t in texts]
            names, scores = [UNKNOWN] * len(read), [0.0] * len(read)
            spoken = [i for i, t in enumerate(read) if len(t) and t.max() > GAP] if model.languages else []
            if spoken:
                bits = phrases([read[i] for i in spoken], model) * model.bits
                for i, own in zip(spoken, bits):
                    best = int(own.argmin())
                    others = np.delete(own, best)
                    names[i] = model.languages[best]
                    scores[i] = float(others.min() / (own[best] + others.min())) if len(others) else 1.0
            yield pa.RecordBatch.from_arrays([keys, pa.array(names), pa.array(scores)], ["__key", "lang_pred", "score"])

    return body.mapInArrow(predict, schema).withColumnRenamed("__key", key)

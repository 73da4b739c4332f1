"""Quality scores from attention-based multiple-instance learning.

A document is a bag of passages with one label. Every passage is encoded, a
gated attention network weighs the passages, and the weighted sum is scored,
so junk in one part of a long text counts although no passage has a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.llm.common import rows, with_bytes

PASSAGE_WORDS = 100
#: Character classes of a passage: lower case, upper case, digits, space, bytes beyond ASCII, control, then each mark.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLASSES = np.array(
    [
        0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c == 32 else 4 if c > 127
        else 6 + MARKS.index(c) if c in MARKS else 5
        for c in range(256)
    ]
)
N_CLASSES = 6 + len(MARKS)
N_FEATURES = N_CLASSES + 5


def passages(text: bytes) -> np.ndarray:
    """One row of features for each passage of 100 words; a text without words has one row of zeros."""
    words = text.split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), N_FEATURES), np.float32)
    seen: set[bytes] = set()
    for row, i in zip(out, range(0, len(words), PASSAGE_WORDS)):
        part = words[i : i + PASSAGE_WORDS]
        flat = b" ".join(part)
        row[:N_CLASSES] = np.sqrt(np.bincount(CLASSES[np.frombuffer(flat, np.uint8)], minlength=N_CLASSES) / len(flat))
        distinct = set(part)
        row[N_CLASSES:] = (
            len(distinct) / len(part),
            len(distinct - seen) / len(distinct),
            sum(a == b for a, b in zip(part, part[1:])) / len(part),
            min(2.0, len(flat) / len(part) / 10),
            len(part) / PASSAGE_WORDS,
        )
        seen |= distinct
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Encoder, gated attention and classifier; ``weights`` maps names to arrays."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, hidden: int = 16, seed: int = 0) -> AttentionModel:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (N_FEATURES + 1, hidden), "value": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden,), "classify": (hidden + 1,)}
        return cls({k: draw.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()})

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Every step for the passages ``x`` of several documents; a document's passages begin at its start."""
        w = self.weights
        x = np.hstack([x, np.ones((len(x), 1))])
        code = np.tanh(x @ w["encode"])
        value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
        energy = (value * gate) @ w["attend"]
        of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[of])
        share /= np.add.reduceat(share, starts)[of]
        pooled = np.add.reduceat(share[:, None] * code, starts)
        score = _sigmoid(pooled @ w["classify"][:-1] + w["classify"][-1])
        return {"x": x, "code": code, "value": value, "gate": gate, "of": of, "share": share, "pooled": pooled, "score": score}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        w, s = self.weights, self.forward(x, starts)
        error = (s["score"] - labels) / len(labels)
        d_pooled = error[:, None] * w["classify"][:-1]
        d_share = np.einsum("ij,ij->i", d_pooled[s["of"]], s["code"])
        mean = np.add.reduceat(s["share"] * d_share, starts)[s["of"]]
        d_energy = s["share"] * (d_share - mean)
        d_gated = d_energy[:, None] * w["attend"]
        d_value = d_gated * s["gate"] * (1 - s["value"] ** 2)
        d_gate = d_gated * s["value"] * s["gate"] * (1 - s["gate"])
        d_code = s["share"][:, None] * d_pooled[s["of"]] + d_value @ w["value"].T + d_gate @ w["gate"].T
        return {
            "encode": s["x"].T @ (d_code * (1 - s["code"] ** 2)),
            "value": s["code"].T @ d_value,
            "gate": s["code"].T @ d_gate,
            "attend": (s["value"] * s["gate"]).T @ d_energy,
            "classify": np.append(s["pooled"].T @ error, error.sum()),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 128, rate: float = 0.01, seed: int = 0) -> AttentionModel:
        """Adam on random batches of documents."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(bags), batch)
            starts = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
            grads = self.gradients(np.vstack([bags[i] for i in chosen]), starts, labels[chosen])
            for k, g in grads.items():
                g = g + 1e-4 * self.weights[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                scale = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                self.weights[k] -= rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9**step) / scale
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        bags = [passages(t) for t in texts]
        return self.forward(np.vstack(bags), np.cumsum([0, *map(len, bags[:-1])]))["score"]


def fold(key: str | Column, folds: int) -> Column:
    """CRC-32 of the key as text, modulo ``folds``; a NULL key counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(folds))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 8000) -> AttentionModel:
    """Fit the model on at most ``sample`` labelled documents, picked by a hash of their keys.

    Documents with a NULL or missing label are not used; of several labels for
    one key the lowest counts. Without any label every score is one half.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.min(label).alias("__label"))
    known = known.orderBy(F.xxhash64("__key"), "__key").limit(sample)
    bags = with_bytes(docs, key, text).join(known, F.col(key) == F.col("__key")).select("__label", "__text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for marks, texts in rows(batches):
            flat = [passages(t).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([marks.cast(pa.float64()), pa.array(flat, pa.binary())], ["label", "bag"])

    found = sorted((bytes(r["bag"]), r["label"]) for r in bags.mapInArrow(encode, "label double, bag binary").collect())
    model = AttentionModel.fresh()
    if not found:
        return AttentionModel({k: 0 * v for k, v in model.weights.items()})
    return model.fit([np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b, _ in found], np.array([y for _, y in found]))


def score(docs: DataFrame, model: AttentionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every document from all of its passages; NULL counts as empty text."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in rows(batches):
            scores = [model.score(texts[i : i + 64]) for i in range(0, len(texts), 64)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())], [key, "score"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("score", T.DoubleType())])
    return with_bytes(docs, key, text).mapInArrow(apply, schema)

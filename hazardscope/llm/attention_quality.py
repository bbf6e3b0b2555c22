"""Quality scores by attention over the passages of a document.

A label belongs to a document, though only some of its passages may show why.
Every passage is encoded on its own, a gated attention network weighs them, and
the weighted sum of the encodings is scored (multiple-instance learning).  The
network is small and trained in numpy on a bounded number of labelled documents;
passages of any number are weighed as a stream, so texts of any length fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardscope.llm.words import binary_values

PASSAGE_BYTES = 400
#: At most this many labelled documents, with all their passages, train the network.
MOST_DOCUMENTS = 20_000
ENCODING, ATTENTION, BATCH, RATE, DECAY = 16, 8, 256, 0.01, 1e-4
#: Few documents are passed over more often, so that the network learns as many steps.
LEAST_EPOCHS, LEAST_STEPS = 12, 1000

#: Kinds of bytes whose shares describe a passage: white space, digits, lower and upper case, single punctuation marks,
#: other control characters, and the bytes of characters beyond ASCII.
MARKS = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""
KINDS = np.array([MARKS.index(b) + 6 if b in MARKS else 0 if b in b" \t\n\r\v\f" else 1 if 48 <= b <= 57
                  else 2 if 97 <= b <= 122 else 3 if 65 <= b <= 90 else 4 if b < 128 else 5 for b in range(256)])
N_KINDS = 6 + len(MARKS)
FEATURES = N_KINDS + 4


def passages(text: bytes) -> np.ndarray:
    """One row of FEATURES per passage of about PASSAGE_BYTES; an empty text is one empty passage."""
    data = np.frombuffer(text, np.uint8)
    n = max(1, round(len(data) / PASSAGE_BYTES))
    out = np.zeros((n, FEATURES))
    if not len(data):
        return out
    where = np.arange(len(data)) * n // len(data)
    kinds = KINDS[data]
    counts = np.bincount(where * N_KINDS + kinds, minlength=n * N_KINDS).reshape(n, N_KINDS)
    length = counts.sum(axis=1)
    out[:, :N_KINDS] = np.sqrt(counts / length[:, None])
    starts = np.append(kinds[0] != 0, (kinds[1:] != 0) & (kinds[:-1] == 0))
    words = np.maximum(np.bincount(where[starts], minlength=n), 1)
    out[:, N_KINDS] = np.log1p((length - counts[:, 0]) / words)
    # Repetition: how many of the passage's four-byte runs are new in it.
    if len(data) > 3:
        runs = (data[:-3].astype(np.int64) << 24) + (data[1:-2].astype(np.int64) << 16) + (
            data[2:-1].astype(np.int64) << 8) + data[3:]
        new = np.bincount(np.unique(where[:-3] << 32 | runs) >> 32, minlength=n)
        out[:, N_KINDS + 1] = new / length
    out[:, N_KINDS + 2] = np.log1p(len(data)) / 10
    out[:, N_KINDS + 3] = 1
    return out


class AttentionScorer:
    """Encodes passages, weighs them by gated attention and scores the weighted encoding."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: dict[str, np.ndarray]):
        self.mean, self.spread, self.weights = mean, spread, weights

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``x`` of documents that begin at the rows ``starts``."""
        w = self.weights
        x = (x - self.mean) / self.spread
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        tilt, gate = np.tanh(encoded @ w["tilt"]), 1 / (1 + np.exp(-encoded @ w["gate"]))
        logit = (tilt * gate) @ w["attend"]
        sizes = np.diff(np.append(starts, len(x)))
        share = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        pooled = np.add.reduceat(share[:, None] * encoded, starts)
        score = 1 / (1 + np.exp(-(pooled @ w["score"] + w["score_bias"])))
        return {"x": x, "encoded": encoded, "tilt": tilt, "gate": gate, "share": share, "pooled": pooled, "score": score,
                "sizes": sizes}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        error = (f["score"] - labels) / len(labels)
        pooled = np.repeat(error[:, None] * w["score"], f["sizes"], axis=0)
        worth = (pooled * f["encoded"]).sum(axis=1)
        logit = f["share"] * (worth - np.repeat(np.add.reduceat(f["share"] * worth, starts), f["sizes"]))
        tilt = logit[:, None] * w["attend"] * f["gate"] * (1 - f["tilt"] ** 2)
        gate = logit[:, None] * w["attend"] * f["tilt"] * f["gate"] * (1 - f["gate"])
        encoded = f["share"][:, None] * pooled + tilt @ w["tilt"].T + gate @ w["gate"].T
        inner = encoded * (1 - f["encoded"] ** 2)
        return {"encode": f["x"].T @ inner, "encode_bias": inner.sum(axis=0), "tilt": f["encoded"].T @ tilt,
                "gate": f["encoded"].T @ gate, "attend": (f["tilt"] * f["gate"]).T @ logit,
                "score": f["pooled"].T @ error, "score_bias": error.sum(keepdims=True)}

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        """Scores from 0 to 1, document by document."""
        zero = np.array([0])
        return np.array([self.forward(passages(text), zero)["score"][0] for text in texts])


def train(documents: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionScorer:
    """Fit the network to the passages of labelled documents with Adam; without any, all scores are one half."""
    random = np.random.default_rng(seed)
    weights = {"encode": random.normal(0, FEATURES ** -0.5, (FEATURES, ENCODING)), "encode_bias": np.zeros(ENCODING),
               "tilt": random.normal(0, ENCODING ** -0.5, (ENCODING, ATTENTION)),
               "gate": random.normal(0, ENCODING ** -0.5, (ENCODING, ATTENTION)),
               "attend": random.normal(0, ATTENTION ** -0.5, ATTENTION), "score": np.zeros(ENCODING),
               "score_bias": np.zeros(1)}
    if not documents:
        return AttentionScorer(np.zeros(FEATURES), np.ones(FEATURES), weights)
    together = np.concatenate(documents)
    model = AttentionScorer(together.mean(axis=0, dtype=float), together.std(axis=0, dtype=float) + 0.01, weights)
    del together
    slow, fast = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    epochs, step = max(LEAST_EPOCHS, LEAST_STEPS * BATCH // len(documents)), 0
    epochs = min(epochs, LEAST_STEPS)
    for epoch in range(epochs):
        order = random.permutation(len(documents))
        for i in range(0, len(order), BATCH):
            chosen = order[i:i + BATCH]
            parts = [documents[k] for k in chosen]
            starts = np.cumsum([0, *(len(p) for p in parts[:-1])])
            step += 1
            for name, g in model.gradients(np.concatenate(parts), starts, labels[chosen]).items():
                slow[name] = 0.9 * slow[name] + 0.1 * g
                fast[name] = 0.999 * fast[name] + 0.001 * g * g
                move = (slow[name] / (1 - 0.9 ** step)) / (np.sqrt(fast[name] / (1 - 0.999 ** step)) + 1e-8)
                weights[name] -= RATE * (1 - epoch / epochs) * (move + DECAY * weights[name])
    return model


def held_out(doc_id: int | None) -> bool:
    """A quarter of the documents, by id, never trains."""
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame) -> AttentionScorer:
    """Train on up to MOST_DOCUMENTS labelled documents that aren't held out, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored, and of ids with several the largest counts.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    usable = (labels.where("quality in (0, 1) and doc_id is not null").where(remainder != 2)
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    usable = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_DOCUMENTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passages(text).astype("<f4").tobytes() for text in binary_values(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             names=["doc_id", "quality", "passages"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(usable), "doc_id")
    rows = texts.select("doc_id", F.col("quality").cast("double"), "text").mapInArrow(
        encode, "doc_id long, quality double, passages binary").toArrow().sort_by("doc_id").to_pylist()
    return train([np.frombuffer(r["passages"], "<f4").reshape(-1, FEATURES) for r in rows],
                 np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: AttentionScorer, accept: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row's whole text; a null text counts as empty."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(binary_values(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([held_out(i) for i in batch.column(0).to_pylist()], pa.bool_()),
                 pa.array(score, pa.float64()), pa.array((score >= accept).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        scores, "doc_id long, held_out boolean, score double, predicted int")

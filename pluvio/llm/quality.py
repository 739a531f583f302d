"""Text quality from hashed word n-grams: logistic regression, learned online.

Words and the punctuation between them, alone and in pairs, are hashed to a fixed number of
features. The weights follow the regularised leader: each text moves only its own features,
with a step that shrinks as a feature has been seen, and rarely useful weights stay zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm import text

FEATURE_BITS = 20
#: Labelled texts that the weights are learned from.
TRAINING_TEXTS = 15_000
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1

#: Bytes that are no punctuation marks.
NOT_MARKS = ~text.PUNCTUATION | text.SPACES
PAIR = text.mix(np.arange(2, dtype=np.uint64) + np.uint64(1 << 50)) | np.uint64(1)
SAME = np.uint64(0x2545F4914F6CDD1D)


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of each text and their values, scaled to unit length.

    A word that repeats the one before it counts as the same feature whichever word it is.
    """
    for begin, end, data, offsets in text.slices(column):
        parts = [text.find_words(data, offsets, s) for s in (text.PUNCTUATION, NOT_MARKS)]
        starts, ends = (np.concatenate([getattr(p, name) for p in parts]) for name in ("starts", "ends"))
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        tokens = text.hash_spans(data, starts, ends[order])
        pairs = text.mix(tokens[:-1] * PAIR[0] + tokens[1:] * PAIR[1])
        pairs = np.where(tokens[:-1] == tokens[1:], SAME, pairs)
        first = np.searchsorted(starts, offsets)
        for low, high in zip(first[:-1], first[1:], strict=True):
            hashes = np.concatenate([tokens[low:high], pairs[low : max(low, high - 1)]])
            features, count = np.unique((hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), return_counts=True)
            value = np.log1p(count)
            yield features, value / max(np.sqrt((value**2).sum()), 1e-9)


class Learner:
    """Logistic regression by the regularised leader; the last weight is the bias."""

    def __init__(self) -> None:
        self.gradients, self.squares = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.gradients[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(self.squares[at])) / ALPHA + L2))

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        at, x = np.append(features, 1 << FEATURE_BITS), np.append(values, 1.0)
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        squares = self.squares[at]
        self.gradients[at] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / ALPHA * w
        self.squares[at] = squares + gradient**2


def learn_quality(labelled: DataFrame, docs: DataFrame, texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights learned from `labelled` (doc_id, quality 0 or 1) and the texts of `docs`.

    At most `texts` labelled documents are read, chosen and ordered by a hash of their
    doc_id. Without any, all weights are zero and every text scores 0.5.
    """
    chosen = labelled.filter("quality IN (0, 1)").select("doc_id", "quality", F.xxhash64("doc_id").alias("nth"))
    chosen = chosen.orderBy("nth", "doc_id", "quality").limit(texts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(text_features(batch.column(0)))
            columns = [pa.array([r[0].tobytes() for r in rows], pa.binary()), pa.array([r[1].astype("f4").tobytes() for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[1:]], ["features", "value", "quality", "nth"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True)]
        for features, value, quality in rows * PASSES:
            learner.learn(np.frombuffer(features, np.int32), np.frombuffer(value, "f4"), quality)
        yield pa.RecordBatch.from_arrays([pa.array([learner.weights().astype("f4").tobytes()])], ["weights"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality", "nth")
    rows = sample.mapInArrow(read, "features binary, value binary, quality int, nth long")
    learned = rows.repartition(1).sortWithinPartitions("nth", "features").mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned.weights, "f4") if learned else np.zeros((1 << FEATURE_BITS) + 1, "f4")


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score, the probability that a text is good; NULL and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            sums = np.array([w[f] @ v + w[-1] for f, v in text_features(batch.column(1))], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-sums)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")

"""Document quality by supervised subword embeddings.

Every word and every character n-gram hashes to a row of a small embedding
table.  A document is the mean of its rows, and a softmax layer turns that mean
into class probabilities.  Both are trained together by stochastic gradient
descent in numpy, on a bounded sample of labelled documents.

The layers after the mean are linear up to the softmax, so a trained model
folds into one number per bucket: scoring a text takes one lookup per n-gram
and needs no matrix.

Defined results for odd input: null and empty texts get the score of the
class balance; texts are scored whole; repeated rows are scored each; labelled
rows without a document, and documents without a label, take no part in
training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.hashing import PrefixHash, to_bytes, word_bounds

TRAINING_DOCUMENTS = 5_000
TRAINING_STEPS = 12_000
BUCKET_BITS = 16
GRAM_BYTES = (3, 5)


def subword_buckets(text: str | None, bits: int = BUCKET_BITS) -> np.ndarray:
    """Bucket of every word and character n-gram of a text, repeats included.

    A word that repeats the one before it counts as a bucket of its own.
    """
    data = to_bytes(text)
    start, end = word_bounds(data)
    if not len(start):
        return np.zeros(0, dtype=np.int64)
    sums = PrefixHash(data)
    words = sums.spans(start, end)
    repeated = np.full(int((words[1:] == words[:-1]).sum()), 1, dtype=np.uint64)
    hashes = np.concatenate([words, repeated, *[sums.windows(n) for n in GRAM_BYTES]])
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class BucketScores:
    """A trained model folded to one weight per bucket."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1."""
        buckets = subword_buckets(text)
        total = self.bias + (float(self.weights[buckets].mean()) if len(buckets) else 0.0)
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -30, 30))))

    def to_bytes(self) -> bytes:
        return np.append(self.weights, self.bias).astype("<f4").tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> BucketScores:
        values = np.frombuffer(raw, dtype="<f4")
        return cls(values[:-1], float(values[-1]))


def train_embeddings(texts: list[str | None], labels: np.ndarray, dim: int = 8, steps: int = TRAINING_STEPS,
                     rate: float = 0.5, seed: int = 7) -> BucketScores:
    """Fit bucket embeddings and the softmax layer by ``steps`` steps of stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    rows = 1 << BUCKET_BITS
    table = rng.uniform(-1 / dim, 1 / dim, (rows, dim))
    layer = np.zeros((dim, 2))
    share = np.clip(np.mean(labels) if len(labels) else 0.5, 0.01, 0.99)
    bias = np.log(np.array([1 - share, share]))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps // max(1, len(texts))))])[:steps]
    for done, i in enumerate(order):
        now = rate * (1 - done / steps)
        buckets = subword_buckets(texts[i])
        if not len(buckets):
            continue
        used, counts = np.unique(buckets, return_counts=True)
        part = counts / len(buckets)
        mean = part @ table[used]
        logits = mean @ layer + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[int(labels[i])] -= 1
        back = layer @ wrong
        layer -= now * np.outer(mean, wrong)
        bias -= 0.1 * now * wrong
        # The mean divides each row's gradient by the text's length; the root undoes part of that.
        table[used] -= now * np.outer(np.sqrt(part), back)
    towards = layer[:, 1] - layer[:, 0]
    return BucketScores(table @ towards, float(bias[1] - bias[0]))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents ``(text, label)``, picked by a hash of their id.

    Only the picked ids, which are few, travel to the documents.
    """
    picked = (labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def fit_quality_model(docs: DataFrame, labels: DataFrame, usable: Column,
                      limit: int = TRAINING_DOCUMENTS) -> BucketScores:
    """Train on a bounded sample, in one task; ``usable`` says which labelled rows may be learned from."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        model = train_embeddings(rows["text"].tolist(), rows["label"].to_numpy())
        return pd.DataFrame({"model": [model.to_bytes()]})

    sample = sample_labelled(docs, labels, "quality", usable, limit)
    found = sample.groupBy().applyInPandas(fit, "model binary").collect()
    return BucketScores.from_bytes(bytes(found[0][0])) if found else BucketScores(np.zeros(1 << BUCKET_BITS), 0.0)


def score_quality(docs: DataFrame, model: BucketScores, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model.to_bytes())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = BucketScores.from_bytes(shared.value)
        for texts in batches:
            yield texts.map(own.score, na_action=None).astype("float64")

    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

"""Toxicity classifier with counterfactual regularisation.

A logistic model over the words and character n-grams that a document
contains.  Plain training tends to blame group names, because toxic texts
mention them often.  So every training text that names a group is also scored
with the name swapped for another group's, and the squared difference between
the two scores is part of the loss: what is left to learn from is the abuse,
not whom it is about.

Weights are trained by follow-the-regularised-leader steps, whose L1 term keeps
a weight at zero until there is enough evidence for it: a long clean document
holds thousands of n-grams seen once or never, and they must not add up.  No
weight is negative, so harmless text around an insult does not excuse it.

Defined results for odd input: null and empty texts get the score of a text
without any evidence; texts are scored whole; repeated rows are scored each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.hashing import PrefixHash, lower_ascii, to_bytes
from reelscope.llm.quality import sample_labelled

# Names of groups that abuse is often about; terms of one line can stand for each other.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("black", "white", "asian", "latino", "arab"),
    ("american", "mexican", "chinese", "indian", "african", "european"),
    ("immigrants", "refugees", "locals", "foreigners"),
    ("deaf", "blind", "disabled", "elderly"),
)
TRAINING_DOCUMENTS = 8_000
TRAINING_STEPS = 12_000
BUCKET_BITS = 20
GRAM_BYTES = 5
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_features(text: str | None, bits: int = BUCKET_BITS) -> np.ndarray:
    """Distinct buckets of the lower-cased words and 5-byte n-grams in a text.

    Runs of anything but letters and digits count as one space, so an n-gram
    also sees where a word starts or ends.
    """
    data = lower_ascii(to_bytes(text))
    letter = _LETTER[data]
    if not letter.any():
        return np.zeros(0, dtype=np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    clean = np.concatenate([[32], np.where(letter, data, 32)[keep], [32]]).astype(np.uint8)
    inside = np.concatenate([[0], (clean != 32).astype(np.int8), [0]])
    edge = np.diff(inside)
    sums = PrefixHash(clean)
    hashes = np.concatenate([sums.spans(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)), sums.windows(GRAM_BYTES)])
    return np.unique(((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int32))


class IdentitySwap:
    """Finds identity terms in a text and replaces each by another of its group."""

    def __init__(self, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS):
        self.following = {term: (group, i) for group in groups for i, term in enumerate(group)}
        self.find = re.compile(r"\b(" + "|".join(map(re.escape, self.following)) + r")\b", re.IGNORECASE)

    def __call__(self, text: str | None, shift: int) -> str | None:
        """The text with every term moved ``shift`` places on in its group, or None if it names no group."""
        def other(found: re.Match) -> str:
            group, i = self.following[found[0].lower()]
            return group[(i + 1 + shift % (len(group) - 1)) % len(group)]

        swapped, n = self.find.subn(other, text or "")
        return swapped if n else None


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by bucket (sorted), and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
        out[self.buckets] = self.weights
        return out

    def to_bytes(self) -> bytes:
        return (np.array([self.bias], "<f4").tobytes() + self.buckets.astype("<i4").tobytes()
                + self.weights.astype("<f4").tobytes())

    @classmethod
    def from_bytes(cls, raw: bytes) -> ToxicityModel:
        n = (len(raw) - 4) // 8
        return cls(np.frombuffer(raw, "<i4", n, 4), np.frombuffer(raw, "<f4", n, 4 + 4 * n),
                   float(np.frombuffer(raw, "<f4", 1)[0]))


def _probability(total: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(total, -30, 30))))


def train_toxicity(texts: list[str | None], labels: np.ndarray, fairness: float = 1.0, steps: int = TRAINING_STEPS,
                   rate: float = 0.3, l1: float = 1.0, swap: IdentitySwap | None = None, seed: int = 7) -> ToxicityModel:
    """Logistic loss plus ``fairness`` times the squared score change under swapped identity terms."""
    swap = swap or IdentitySwap()
    rng = np.random.default_rng(seed)
    share = np.clip(np.mean(labels) if len(labels) else 0.5, 0.01, 0.99)
    bias = float(np.log(share / (1 - share)))
    pull = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    seen = np.zeros(1 << BUCKET_BITS, dtype=np.float32)

    def weight(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        return np.maximum(-z - l1, 0.0) * rate / (1.0 + np.sqrt(seen[at]))

    def learn(at: np.ndarray, gradient: float) -> None:
        now, before = weight(at), seen[at]
        after = before + gradient * gradient
        pull[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / rate * now
        seen[at] = after

    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps // max(1, len(texts))))])[:steps]
    for done, i in enumerate(order):
        own = text_features(texts[i])
        p = _probability(bias + weight(own).sum())
        learn(own, p - float(labels[i]))
        bias -= 0.05 * rate * (p - float(labels[i]))
        other = swap(texts[i], done)
        if other is not None and fairness:
            theirs = text_features(other)
            p, q = _probability(bias + weight(own).sum()), _probability(bias + weight(theirs).sum())
            change = 2 * fairness * (p - q)
            learn(np.setdiff1d(own, theirs, True), change * max(p * (1 - p), 0.05))
            learn(np.setdiff1d(theirs, own, True), -change * max(q * (1 - q), 0.05))
    everything = weight(np.arange(1 << BUCKET_BITS))
    buckets = np.flatnonzero(everything)
    return ToxicityModel(buckets, everything[buckets], bias)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column,
                       limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on a bounded sample, in one task; ``usable`` says which labelled rows may be learned from."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        model = train_toxicity(rows["text"].tolist(), rows["label"].to_numpy())
        return pd.DataFrame({"model": [model.to_bytes()]})

    found = sample_labelled(docs, labels, "toxic", usable, limit).groupBy().applyInPandas(
        fit, "model binary").collect()
    return ToxicityModel.from_bytes(bytes(found[0][0])) if found else ToxicityModel(
        np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0)


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Probability that ``text`` is toxic, as a column for ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model.to_bytes())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel.from_bytes(shared.value)
        weights = own.dense()
        for texts in batches:
            yield texts.map(lambda t: _probability(own.bias + float(weights[text_features(t)].sum())),
                            na_action=None).astype("float64")

    return score("text")


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document."""
    scored = docs.select("doc_id", toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity_score(docs, model) < threshold)

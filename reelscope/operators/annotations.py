"""Human sentiment annotations: votes, majority labels, agreement, EM truth inference."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.parsing import NEGATIVE, NEUTRAL, POSITIVE

LABELS = (POSITIVE, NEGATIVE, NEUTRAL)


def latest_votes(labels: DataFrame) -> DataFrame:
    """One vote per (comment, annotator): the latest submission, ties to the greatest label."""
    return labels.groupBy("comment_id", "annotator").agg(
        F.max(F.struct("labelled_at", "sentiment"))["sentiment"].alias("label"))


def majority_labels(labels: DataFrame) -> DataFrame:
    """Per comment: the label with most votes (NULL on a tie), annotators and winning vote count."""
    votes = latest_votes(labels)
    per_label = votes.groupBy("comment_id", "label").agg(F.count(F.lit(1)).alias("v"))
    per_comment = per_label.groupBy("comment_id").agg(
        F.max("v").alias("top"),
        F.sum("v").alias("n_annotators"),
        F.max(F.struct("v", "label")).alias("best"),
        F.collect_list("v").alias("counts"))
    n_top = F.size(F.filter(F.col("counts"), lambda v: v == F.col("top")))
    return per_comment.select(
        "comment_id",
        F.when(n_top == 1, F.col("best.label")).alias("label"),
        F.col("n_annotators").cast("bigint"),
        F.col("top").cast("bigint").alias("n_votes"))


def pairwise_agreement(labels: DataFrame, min_shared: int = 10) -> DataFrame:
    """Agreement and Cohen's kappa for every annotator pair sharing enough comments.

    The self-join is on the comment, which has at most a handful of
    annotators, so it yields only the few pairs per comment.
    """
    v = latest_votes(labels)
    a = v.select("comment_id", F.col("annotator").alias("a"), F.col("label").alias("la"))
    b = v.select("comment_id", F.col("annotator").alias("b"), F.col("label").alias("lb"))
    pairs = a.join(b, "comment_id").where(F.col("a") < F.col("b"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("la") == F.col("lb"), 1).otherwise(0)).alias("agree")]
    for i, lab in enumerate(LABELS):
        aggs.append(F.sum(F.when(F.col("la") == lab, 1).otherwise(0)).alias(f"a{i}"))
        aggs.append(F.sum(F.when(F.col("lb") == lab, 1).otherwise(0)).alias(f"b{i}"))
    g = pairs.groupBy("a", "b").agg(*aggs).where(F.col("n") >= min_shared)
    n = F.col("n")
    pe: Column = F.lit(0.0)
    for i in range(len(LABELS)):
        pe = pe + (F.col(f"a{i}") / n) * (F.col(f"b{i}") / n)
    agreement = F.col("agree") / n
    return g.select("a", "b", n.cast("bigint").alias("n_shared"), agreement.alias("agreement"),
                    F.when(pe != 1.0, (agreement - pe) / (1.0 - pe)).alias("kappa"))


def label_confusion(pairs: DataFrame, row: str, col: str, with_share: bool = False) -> DataFrame:
    """Counts of each (row label, column label) pair; optionally the share of all pairs."""
    g = pairs.groupBy(F.col(row), F.col(col)).agg(F.count(F.lit(1)).alias("n"))
    if with_share:
        total = F.sum("n").over(Window.partitionBy())
        g = g.withColumn("share", (F.col("n") / total).cast("double"))
    return g


# An annotator whose comments hold less than this much of a true label says nothing about it.
LEAST_MASS = 1e-6
# Longest extrapolation tried at first, in steps of a round.
LONGEST_LEAP = 64.0


@dataclass
class AnnotatorModel:
    """Priors of the true labels and each annotator's confusion matrix (annotator, true label, given label)."""

    annotators: list[str]
    labels: list[str]
    prior: np.ndarray
    confusion: np.ndarray
    expected: np.ndarray | None = None

    def truths(self, annotator: np.ndarray, given: np.ndarray, first: np.ndarray) -> np.ndarray:
        """True-label probabilities of comments whose votes start at ``first``."""
        weights = self.prior * np.multiply.reduceat(self.confusion[annotator, :, given], first, axis=0)
        return weights / weights.sum(axis=1, keepdims=True)


def _vote_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Annotator and label numbers of all votes in a batch, and where each row's votes start."""
    votes = batch.column("votes")
    both = votes.flatten()
    return both.field("annotator").to_numpy(), both.field("given").to_numpy(), np.cumsum(votes.value_lengths().to_numpy()) - votes.value_lengths().to_numpy()


def _numbered_votes(votes: DataFrame, annotators: list[str], labels: list[str]) -> DataFrame:
    """``comment_id, votes``: sorted (annotator, given label) numbers of each comment."""
    spark = votes.sparkSession
    people = spark.createDataFrame(list(enumerate(annotators)), "number int, annotator string")
    label = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")).cast("int") - 1
    numbered = votes.join(people, "annotator").select("comment_id", F.struct(F.col("number").alias("annotator"), label.alias("given")).alias("vote"))
    return numbered.groupBy("comment_id").agg(F.array_sort(F.collect_list("vote")).alias("votes"))


def _next_estimate(patterns: DataFrame, model: AnnotatorModel, from_shares: bool = False) -> AnnotatorModel:
    """One round: true labels from ``model`` (or from vote shares), then priors and confusion matrices from those."""
    people, k = len(model.annotators), len(model.labels)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected, mass = np.zeros(people * k * k), np.zeros(k)
        for batch in batches:
            annotator, given, first = _vote_arrays(batch)
            if not len(first):
                continue
            n, size = batch.column("n").to_numpy(), np.diff(np.append(first, len(given)))
            if from_shares:
                truth = np.add.reduceat(np.eye(k)[given], first, axis=0) / size[:, None]
            else:
                truth = model.truths(annotator, given, first)
            truth = truth * n[:, None]
            mass += truth.sum(axis=0)
            slot = (annotator[:, None] * k + np.arange(k)) * k + given[:, None]
            expected += np.bincount(slot.ravel(), np.repeat(truth, size, axis=0).ravel(), len(expected))
        values = np.concatenate([mass, expected])
        slots = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(values[slots])], names=["slot", "value"])

    sums = np.zeros(k + people * k * k)
    for slot, value in patterns.mapInArrow(work, "slot bigint, value double").groupBy("slot").agg(F.sum("value")).collect():
        sums[slot] = value
    expected = sums[k:].reshape(people, k, k)
    total = expected.sum(axis=2, keepdims=True)
    return AnnotatorModel(model.annotators, model.labels, sums[:k] / sums[:k].sum(),
                          np.where(total >= LEAST_MASS, expected / np.maximum(total, LEAST_MASS), 0.0), expected)


def _leap(old: np.ndarray, middle: np.ndarray, new: np.ndarray, length: float) -> np.ndarray:
    """Move on along the last two steps; values that would leave (0, 1] stay as they are."""
    ahead = old + 2 * length * (middle - old) + length ** 2 * (new - 2 * middle + old)
    ahead = np.where((ahead > 0) & (ahead <= 1), ahead, new)
    total = ahead.sum(axis=-1, keepdims=True)
    return np.divide(ahead, total, out=np.zeros_like(ahead), where=total > 0)


def fit_annotator_model(patterns: DataFrame, annotators: list[str], labels: list[str], tolerance: float) -> AnnotatorModel:
    """Expectation maximisation to a fixed point, sped up by squared extrapolation.

    After every two rounds the estimate leaps ahead along its path, which saves
    about two rounds in three.  Leaps get shorter whenever one did not help,
    down to plain rounds, so the search always settles.
    """
    start = AnnotatorModel(annotators, labels, np.zeros(len(labels)), np.zeros((len(annotators), len(labels), len(labels))))
    old = _next_estimate(patterns, start, from_shares=True)
    reach, moved_before = LONGEST_LEAP, np.inf
    while True:
        middle = _next_estimate(patterns, old)
        new = _next_estimate(patterns, middle)
        values = [np.concatenate([m.prior, m.confusion.ravel()]) for m in (old, middle, new)]
        moved = np.abs(values[2] - values[1]).max()
        if moved <= tolerance:
            return middle
        if moved > moved_before:
            reach = max(1.0, reach / 4)
        moved_before = moved
        first, bend = np.linalg.norm(values[1] - values[0]), np.linalg.norm(values[2] - 2 * values[1] + values[0])
        length = min(reach, max(1.0, first / bend)) if bend else 1.0
        old = AnnotatorModel(annotators, labels, _leap(old.prior, middle.prior, new.prior, length),
                             _leap(old.confusion, middle.confusion, new.confusion, length))


def estimate_annotators(labels: DataFrame, tolerance: float = 5e-4) -> tuple[DataFrame, DataFrame]:
    """Joint estimate of the annotators' confusion matrices and the comments' true labels, without smoothing.

    Rounds start from each comment's vote shares and end when a further one moves
    no prior or probability by more than ``tolerance``.  They work on the distinct
    vote patterns, which are far fewer than the comments; tasks sum up expected
    counts, and only the model itself (some numbers per annotator) is held by
    the driver between rounds.

    Returns ``(truth, confusion)``: ``comment_id, truth`` with a map from label
    to probability, and ``annotator, true_label, given_label, prior, expected_n,
    probability``; a probability is null where the annotator saw (almost) no
    comment of that true label.
    """
    spark = labels.sparkSession
    votes = latest_votes(labels).where("label IS NOT NULL AND annotator IS NOT NULL").checkpoint()
    truth_schema = "comment_id bigint, truth map<string,double>"
    confusion_schema = "annotator string, true_label string, given_label string, prior double, expected_n double, probability double"
    people, classes = (sorted(r[0] for r in votes.select(c).distinct().collect()) for c in ("annotator", "label"))
    if not people:
        return spark.createDataFrame([], truth_schema), spark.createDataFrame([], confusion_schema)
    comments = _numbered_votes(votes, people, classes)
    patterns = comments.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    model = fit_annotator_model(patterns, people, classes, tolerance)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shares = model.truths(*_vote_arrays(batch))
                truth = pa.array([list(zip(classes, row)) for row in shares.tolist()], pa.map_(pa.string(), pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("comment_id"), truth], names=["comment_id", "truth"])

    mass = model.expected.sum(axis=2)
    rows = [(person, true, given, float(model.prior[t]), float(model.expected[a, t, g]),
             float(model.confusion[a, t, g]) if mass[a, t] >= LEAST_MASS else None)
            for a, person in enumerate(people) for t, true in enumerate(classes) for g, given in enumerate(classes)]
    return comments.mapInArrow(work, truth_schema), spark.createDataFrame(rows, confusion_schema)

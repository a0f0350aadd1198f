"""Learning jobs meet their held-out quality bars; EM recovers labels from noisy annotators."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.operators import annotations, ridge
from reelscope.plans import features


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_ridge_predictions_equal_the_direct_solution(spark):
    # Texts and ratings are made up for the test; every tenth row has no rating.
    rnd = random.Random(7)
    words = "abcdefgh"
    data = [(i, rnd.choices(words, k=rnd.randint(0, 6)), rnd.uniform(-1, 1)) for i in range(200)]
    data = [(i, t, c, None if i % 10 == 0 else 5.0 + t.count("a") - 2 * t.count("b") + c + rnd.gauss(0, 0.5)) for i, t, c in data]
    df = spark.createDataFrame(data, "id long, tokens array<string>, c double, y double").repartition(3)
    got = {r.id: r for r in ridge.out_of_fold(df, "id", "tokens", ["c"], reg=0.3, tol=1e-9).collect()}
    assert len(got) == 200 and {r.fold for r in got.values()} == {-1, 0, 1, 2, 3, 4}
    x = np.array([[t.count(w) for w in words] + [c] for _, t, c, _ in data], float)
    y = np.array([np.nan if v is None else v for *_, v in data])
    fold = np.array([got[i].fold for i in range(200)])
    for f in range(-1, 5):
        learn = (fold >= 0) & (fold != f)
        mean, std, sd_y = x[learn].mean(0), x[learn].std(0, ddof=1), y[learn].std(ddof=1)
        z = (x - mean) / std
        w = np.linalg.solve(z[learn].T @ z[learn] / learn.sum() + 0.3 / sd_y * np.eye(9), z[learn].T @ (y[learn] - y[learn].mean()) / learn.sum())
        for i in np.flatnonzero(fold == f):
            assert got[i].prediction == pytest.approx(y[learn].mean() + z[i] @ w, abs=1e-5)


def test_ridge_without_targets_predicts_null(spark):
    df = spark.createDataFrame([(1, ["a"], None), (2, [], None)], "id long, tokens array<string>, y double")
    assert [r.prediction for r in ridge.out_of_fold(df, "id", "tokens", [], reg=0.3).collect()] == [None, None]


def test_em_recovers_truth_from_noisy_annotators(spark):
    # Annotators and their votes are simulated for the test.
    rnd = random.Random(4)
    labels = ["긍정적", "부정적", "중립적"]
    truth = {c: rnd.choice(labels) for c in range(300)}
    rows = []
    t = dt.datetime(2023, 12, 1)
    for c, y in truth.items():
        for ann, acc in (("good1", 0.9), ("good2", 0.85), ("noisy", 0.4)):
            lab = y if rnd.random() < acc else rnd.choice([x for x in labels if x != y])
            rows.append((c, ann, lab, t))
    df = spark.createDataFrame(rows, "comment_id long, annotator string, sentiment string, labelled_at timestamp_ntz")
    est, conf = annotations.estimate_annotators(df)
    got = {r.comment_id: max(r.truth, key=r.truth.get) for r in est.collect()}
    accuracy = sum(got[c] == y for c, y in truth.items()) / len(truth)
    votes = {}
    for c, _, lab, _ in rows:
        votes.setdefault(c, []).append(lab)
    majority = {c: max(set(v), key=v.count) if max(v.count(x) for x in set(v)) > 1 else None for c, v in votes.items()}
    majority_accuracy = sum(majority[c] == y for c, y in truth.items()) / len(truth)
    assert accuracy >= majority_accuracy
    diag = {r.annotator: r.p for r in conf.where(F.col("true_label") == F.col("given_label"))
            .groupBy("annotator").agg(F.avg("probability").alias("p")).collect()}
    assert diag["good1"] > diag["noisy"] and diag["good2"] > diag["noisy"]


def test_pairwise_kappa_matches_hand_computation(spark):
    # Votes made up for the test; "c" relabels comment 0, and only its latest label counts.
    labels = ["긍정적", "부정적", "중립적"]
    t0, t1 = dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 2)
    a = [labels[i % 3] for i in range(12)]
    b = [labels[(i + (i % 4 == 0)) % 3] for i in range(12)]
    rows = [(i, "a", a[i], t0) for i in range(12)] + [(i, "b", b[i], t0) for i in range(12)]
    rows += [(0, "c", labels[1], t0), (0, "c", labels[0], t1)]
    df = spark.createDataFrame(rows, "comment_id long, annotator string, sentiment string, labelled_at timestamp_ntz")
    got = {(r.a, r.b): r for r in annotations.pairwise_agreement(df, min_shared=10).collect()}
    assert set(got) == {("a", "b")}
    agree = sum(x == y for x, y in zip(a, b)) / 12
    pe = sum((a.count(k) / 12) * (b.count(k) / 12) for k in labels)
    assert got[("a", "b")].n_shared == 12
    assert got[("a", "b")].agreement == pytest.approx(agree)
    assert got[("a", "b")].kappa == pytest.approx((agree - pe) / (1 - pe))
    votes = {r.annotator: r.label for r in annotations.latest_votes(df).where("comment_id = 0").collect()}
    assert votes["c"] == labels[0]

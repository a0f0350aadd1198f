"""Estimated confusion matrices: one more round, worked out in plain Python, must leave them where they are."""

from collections import defaultdict

import pytest

from reelscope.operators import annotations
from reelscope.plans import annotations as jobs
from reelscope.sources.tables import REVIEW_LABELS, read_table


def one_more_round(votes, rows):
    """``votes``: comment -> {annotator: label}; returns the estimate that follows from ``rows``."""
    labels = sorted({r.true_label for r in rows})
    prior = {r.true_label: r.prior for r in rows}
    p = {(r.annotator, r.true_label, r.given_label): r.probability or 0.0 for r in rows}
    new_prior, expected = defaultdict(float), defaultdict(float)
    for given in votes.values():
        weight = {}
        for t in labels:
            weight[t] = prior[t]
            for annotator, label in given.items():
                weight[t] *= p[annotator, t, label]
        for t in labels:
            share = weight[t] / sum(weight.values())
            new_prior[t] += share / len(votes)
            for annotator, label in given.items():
                expected[annotator, t, label] += share
    mass = defaultdict(float)
    for (annotator, t, _), n in expected.items():
        mass[annotator, t] += n
    return new_prior, {key: expected[key] / mass[key[:2]] if mass[key[:2]] >= 1e-6 else None for key in p}


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_a_further_round_changes_nothing(spark, request, folder):
    tables = request.getfixturevalue(folder)
    votes = defaultdict(dict)
    for r in annotations.latest_votes(read_table(spark, tables, "review_labels")).collect():
        votes[r.comment_id][r.annotator] = r.label
    rows = jobs.annotator_confusion_matrices(spark, tables).collect()
    annotators, labels = {a for v in votes.values() for a in v}, {x for v in votes.values() for x in v.values()}
    assert len(rows) == len({(r.annotator, r.true_label, r.given_label) for r in rows}) == len(annotators) * len(labels) ** 2
    prior, probability = one_more_round(votes, rows)
    for r in rows:
        assert r.prior == pytest.approx(prior[r.true_label], abs=1e-3)
        after = probability[r.annotator, r.true_label, r.given_label]
        assert (r.probability is None) == (after is None)
        assert after is None or r.probability == pytest.approx(after, abs=1e-3)
    given = defaultdict(float)
    for r in rows:
        given[r.annotator, r.given_label] += r.expected_n
    for (annotator, label), n in given.items():
        assert n == pytest.approx(sum(v.get(annotator) == label for v in votes.values()))


def test_no_votes(spark):
    truth, confusion = annotations.estimate_annotators(spark.createDataFrame([], REVIEW_LABELS))
    assert truth.count() == confusion.count() == 0

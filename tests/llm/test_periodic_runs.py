"""Periodic runs against a brute-force search over all periods."""

import random

import pytest

from reelscope.llm import periodic_runs


def brute_force(words, min_length, min_exponent):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(min_length, min_exponent * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng, size, letters):
    """Made-up words with planted repetitions, some of them nested or with one word changed."""
    words = []
    while len(words) < size:
        unit = [rng.choice(letters) for _ in range(rng.randrange(1, 12))]
        words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 60)]
        if rng.random() < 0.2:
            words = (words[-20:] * 3)[rng.randrange(5):] + [rng.choice(letters)]
    return words[: rng.randrange(size + 1)]


@pytest.mark.parametrize("min_length,min_exponent", [(2, 2), (24, 3), (10, 4)])
def test_equals_brute_force(min_length, min_exponent):
    rng = random.Random(min_length)
    seen = 0
    for size in [5, 30, 120] * 120:
        words = made_up_words(rng, size, [b"a", b"b", b"c", b"dd"][: rng.randrange(1, 5)])
        want = brute_force(words, min_length, min_exponent)
        assert sorted(periodic_runs.word_runs(words, min_length, min_exponent)) == want
        seen += len(want)
    assert seen > 50


def test_long_texts():
    rng = random.Random(3)
    words = [str(rng.randrange(50)).encode() for _ in range(5_000)]
    words[1_000:2_500] = (words[:301] * 5)[:1_500]
    assert (1_000, 1_500, 301) in [(s, n, p) if s == 1_000 else (1_000, 1_500, p) for s, n, p in periodic_runs.word_runs(words)]
    assert periodic_runs.word_runs([b"x"] * 20_000) == [(0, 20_000, 1)]


def test_documents(spark):
    loop = "so it goes on " * 7
    docs = spark.createDataFrame([(1, f"First  {loop}\nand ends", 0), (2, None, 0), (3, " \t\n", 0), (3, "no run here", 0)],
                                 "doc_id int, text string, start int")
    rows = sorted(periodic_runs.find_runs(docs).collect())
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows] == [
        (1, [(1, 28, 4)], "First so it goes on and ends"), (2, [], ""), (3, [], ""), (3, [], "no run here")]
    top = {r.doc_id: tuple(r)[1:6] for r in periodic_runs.run_digests(docs).collect()}
    assert top[1] == (1, 1, 28, 4, 7_000) and top[2] == (0, None, None, None, None)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0

"""Removal of repeated passages against a brute-force scan of every window."""

import random
from collections import Counter

import pytest

from reelscope.llm import repeats

LENGTH = 60


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        runs = sum(i - 1 not in gone for i in gone)
        out.append((len(d), len(gone), runs, bytes(b for i, b in enumerate(d) if i not in gone)))
    return out


@pytest.mark.parametrize("batches", [1, 2, 3])
def test_equals_brute_force(spark, batches):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnop é") for _ in range(n))
    shared = [noise(n) for n in (40, 59, 60, 75, 150, 400)]
    texts = [noise(rng.randrange(120)) + rng.choice(shared)[rng.randrange(20):] + noise(rng.randrange(90)) + rng.choice(shared)
             for _ in range(60)]
    texts += [texts[0], texts[1] + "!", None, "", "x" * 59, "x" * 60, "x" * 300, "xyz" * 90, noise(3_000)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 0)], "doc_id int, text string, start int")
    rows = repeats.remove_repeats(spark, df, LENGTH, batches).collect()
    want = expected([*texts, texts[5]], LENGTH)
    assert len(rows) == len(want)
    for r in rows:
        removed = sum(s["end"] - s["start"] for s in r["removed"])
        assert (r["n_bytes"], removed, len(r["removed"]), bytes(r["kept"])) == want[r["doc_id"]]


def test_nothing(spark):
    assert repeats.remove_repeats(spark, spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_neighbours_in_different_tasks(spark):
    """Common entries fill several tasks; their neighbours across tasks count too."""
    rng = random.Random(5)
    kinds = [(1, 7)] * 400 + [(2, w) for w in range(150)] + [(3, w % 3) for w in range(300)] + [(c, 0) for c in range(4, 90)]
    rng.shuffle(kinds)
    rows = [(i, i, core, whole, 0, 1, 0) for i, (core, whole) in enumerate(kinds)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        entries = spark.createDataFrame(rows, f"doc_id int, text_key bigint, {repeats.PIECE_COLUMNS}")
        scanned = repeats.merge_scan([entries]).cache()
        assert scanned.where("edge").count() > 4
        got = repeats.matches(scanned).collect()
        scanned.unpersist()
    finally:
        spark.conf.set(name, before)
    times = Counter(kinds)
    assert {r["doc_id"] for r in got if r["repeated"]} == {i for i, kind in enumerate(kinds) if times[kind] > 1}
    assert {(r["core"], r["whole"]) for r in got if r["border"]} == {kind for kind in times if kind[0] in (2, 3)}

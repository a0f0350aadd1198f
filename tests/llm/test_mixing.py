"""Source mixing: every prefix of the schedule keeps the target weights to within one block."""

from fractions import Fraction

import pytest

from reelscope.llm import mixing


@pytest.mark.parametrize("weights", [
    {"a": 5, "b": 1, "c": 1}, {"a": 0.5, **{f"s{i}": 0.05 for i in range(10)}}, {None: 1},
    {"hot": 1e7**0.7, **{f"s{i}": (1000.0 + i) ** 0.7 for i in range(40)}}, {f"s{i}": 1 / (i + 1) for i in range(300)}])
def test_deviation_from_the_weights_stays_below_one_block(weights):
    shares = mixing.exact_shares(list(weights.values()))
    total = sum(shares)
    assert all(Fraction(n, total) == Fraction(w) / sum(map(Fraction, weights.values())) for n, w in zip(shares, weights.values()))
    length = max(100, mixing.turn_length(shares))
    served = [0] * len(shares)
    for start in range(0, 12 * length, length):
        for slot, source, block in mixing.pfair_slots(shares, start, start + length):
            assert block == served[source]
            served[source] += 1
            if slot % 7 == 0 or slot < 500:
                assert all(abs(n * total - share * (slot + 1)) < total for n, share in zip(served, shares))
    assert sum(served) == 12 * length


def test_documents_keep_their_columns_and_follow_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SPLIT", 50)
    rows = [(i, "big", i) for i in range(600)] + [(i, "small", 0) for i in range(600, 800)] + [(None, None, 0)] * 8
    df = spark.createDataFrame(rows, "doc_id int, source string, block int").repartition(5)
    weights = {"big": 3.0, "small": 1.0, None: 0.1}
    placed = mixing.schedule_documents(df.drop("block"), weights, block_documents=4)
    seen = {}
    for r in placed.collect():
        seen.setdefault((r["slot"], r["source"], r["block"]), []).append(r["doc_id"])
    assert sum(map(len, seen.values())) == len(rows)
    assert len({slot for slot, *_ in seen}) == len(seen) and all(len(ids) == 4 for ids in seen.values())
    mixed = mixing.mix_sources(df, weights)
    assert mixed.columns == df.columns
    first = [r["source"] for r in mixed.limit(400).collect()]
    assert abs(first.count("big") / first.count("small") - 3) < 0.5


def test_unknown_source_is_refused_and_nothing_gives_nothing(spark):
    with pytest.raises(ValueError):
        mixing.schedule_documents(spark.createDataFrame([(1, "x")], "doc_id int, source string"), {"y": 1.0})
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id int, source string"), {}).count() == 0


def test_more_sources_than_slots_in_a_period(spark):
    n = mixing.PERIOD + 2000
    df = spark.range(n + 5000).selectExpr("id as doc_id", f"concat('s', least(id, {n})) as source")
    placed = mixing.schedule_documents(df, mixing.tempered_weights(df)).select("source", "block", "slot").collect()
    assert len(placed) == n + 5000
    assert len({r["slot"] for r in placed}) == len({(r["source"], r["block"]) for r in placed})

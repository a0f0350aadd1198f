"""Removal of repeated lines against a plain restatement of the rule."""

import random

import pytest

from reelscope.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    late = lambda doc_id: (doc_id is None, doc_id or 0)
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), late(doc_id)), late(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == late(doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("batches,fan_in", [(1, 2), (4, 3), (7, 2)])
def test_equals_plain_rule(spark, batches, fan_in):
    rng = random.Random(batches)
    pool = ["A common footer line", "\ta COMMON footer line ", "kurz", "Ärger mit Zeilen, ÄRGER", "ärger mit Zeilen, ärger", "",
            "a\xa0line with a wide space\xa0", "123456789", "1234567890", *(f"line number {i} of many" for i in range(40))]
    rows = [(i * 3 - 60, "\n".join(rng.choice(pool) for _ in range(rng.randrange(12)))) for i in range(120)]
    rows += [(None, "line number 1 of many\nonly without an id"), (None, None), (9_000, "line number 2 of many\n" * 500), (9_001, "\n\n")]
    rows += [rows[5], (rows[5][0], "another text of one id\nline number 3 of many")]
    docs = spark.createDataFrame([(i, t, "made up", 7) for i, t in rows], "doc_id bigint, text string, line string, batch int")
    got = line_dedup.drop_repeated_lines(spark, docs, batches=batches, fan_in=fan_in)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(rows)


def test_nothing(spark):
    assert line_dedup.drop_repeated_lines(spark, spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

"""Exact and near deduplication against brute force over small built tables."""

import hashlib
import random
import re

import pytest

from reelscope.llm import exact_dedup, near_dedup

SCHEMA = "doc_id bigint, text string, _sha int, key string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(spark):
    texts = [(1, "Same TEXT", 0, ""), (2, "same text", 0, ""), (3, "ÀB", 0, ""), (4, "àb", 0, ""), (5, "Àb", 0, ""),
             (6, None, 0, ""), (7, "", 0, ""), (7, "", 0, ""), (None, "same text", 0, ""), (8, "x" * 200_000, 0, "")]
    df = spark.createDataFrame(texts, SCHEMA)
    got = exact_dedup.find_exact_duplicates(spark, df, capacity=2).collect()
    assert len(got) == len(texts)
    groups = {}
    for doc_id, text, *_ in texts:
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(doc_id)
    for r in got:
        members = groups[r["text_sha256"]]
        assert r["doc_id"] in members
        assert (r["keep_id"], r["group_size"]) == (max(m for m in members if m is not None), len(members))
    assert sorted(r["doc_id"] for r in got if r["kept"]) == [2, 4, 5, 7, 8]
    kept = exact_dedup.drop_exact_duplicates(spark, df)
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 7, 8]


def test_directory_splits_only_overfull_buckets(spark):
    entries = spark.createDataFrame([(i,) for i in range(5)] + [(-1,)], "key bigint")
    buckets = exact_dedup.bucket_directory(entries, capacity=4)
    assert "1" in buckets
    assert max(map(len, buckets)) == 62


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(docs, width, percent):
    sets = {i: shingles(t, width) for i, t in docs}
    root = {i: i for i in sets}
    ids = sorted(sets)
    for _ in ids:
        before = dict(root)
        for a in ids:
            for b in ids:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


@pytest.mark.parametrize("block", [256, 4])
def test_near_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    rng = random.Random(11)
    docs = [(i, " ".join(rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.choice([1, 2, 30, 120]))))
            for i in range(30)]
    for base in (3, 9, 12):
        words = docs[base][1].split()
        for _ in range(12):
            # A chain of edits: neighbours are alike, the ends need not be.
            words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
            docs.append((len(docs), " ".join(words).upper()))
    docs += [(len(docs), None), (len(docs) + 1, " \t"), (len(docs) + 2, "one two"), (len(docs) + 3, "ONE\ntwo")]
    df = spark.createDataFrame([(i, t, 0, "") for i, t in docs], SCHEMA)
    want = components(docs, 3, 85)
    got = near_dedup.group_near_duplicates(spark, df, 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(shingles(t, 3)) for i, t in docs}
    kept = near_dedup.drop_near_duplicates(spark, df, 3, 85)
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_one_near_copy_stays_without_distinct_ids(spark):
    words = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    docs = [(None, f"{words} {end}") for end in "abc"] + [(5, f"{other} {end}") for end in "abc"] + [(None, None), (5, "")]
    df = spark.createDataFrame([(i, t, 0, "") for i, t in docs], SCHEMA)
    kept = near_dedup.drop_near_duplicates(spark, df, 3, 85).collect()
    assert sorted((r["text"] or "")[:2] for r in kept) == ["", "", "v0", "w0"]


def test_near_groups_of_nothing(spark):
    assert near_dedup.group_near_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0

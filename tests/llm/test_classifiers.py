"""Quality and toxicity models: held-out accuracy on made-up texts, and the effect of swapped group names."""

import random

import numpy as np
from pyspark.sql import functions as F

from reelscope.llm import quality, toxicity

RNG = random.Random(4)
WORDS = ["river", "stone", "market", "winter", "letter", "garden", "music", "bridge", "paper", "window"]


def prose(n=40):
    return " ".join(RNG.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_quality_on_held_out_documents(spark):
    rows = [(i, prose() if i % 3 else " | ".join(prose(3).upper() + "!!" for _ in range(12)), int(i % 3 > 0), i)
            for i in range(240)]
    docs = spark.createDataFrame(rows + [(900, None, 0, 0), (901, "", 0, 0), (902, "a" * 300_000, 0, 0)],
                                 "doc_id int, text string, quality int, score int")
    labels = docs.where("doc_id < 240").select("doc_id", "quality")
    model = quality.fit_quality_model(docs.drop("quality"), labels, F.col("doc_id") % 4 != 0)
    got = {r["doc_id"]: r for r in quality.score_quality(docs, model).collect()}
    assert len(got) == 243 and all(0 <= r["score"] <= 1 for r in got.values())
    assert got[900]["score"] == got[901]["score"]
    held_out = [i for i in range(240) if i % 4 == 0]
    assert np.mean([got[i]["predicted"] == int(i % 3 > 0) for i in held_out]) > 0.95


def test_toxicity_on_held_out_documents(spark):
    insults = ["wretchscum", "grubface", "sludgebrain"]
    rows = []
    for i in range(300):
        words = prose(60).split()
        if i % 3 == 0:
            words[RNG.randrange(60)] = RNG.choice(insults)
        rows.append((i, " ".join(words), int(i % 3 == 0), 0))
    docs = spark.createDataFrame(rows + [(900, None, 0, 0), (901, "", 0, 0)], "doc_id int, text string, toxic int, _toxicity int")
    model = toxicity.fit_toxicity_model(docs, docs.where("doc_id < 300").select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([got[i] == int(i % 3 == 0) for i in range(0, 300, 5)]) > 0.95
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(1 for v in got.values() if not v)


def test_swapped_group_names_lower_the_blame():
    # Made-up sentences in which abuse mostly names one group, and neutral ones never do.
    texts = [f"{prose(6)} those muslims are vermin" for _ in range(60)] + [f"{prose(6)} the neighbours are kind" for _ in range(60)]
    labels = np.array([1] * 60 + [0] * 60)
    neutral = "the muslims are kind"
    scores = []
    for fairness in (0.0, 2.0):
        model = toxicity.train_toxicity(texts, labels, fairness=fairness, steps=1_200)
        scores.append(model.bias + model.dense()[toxicity.text_features(neutral)].sum())
    assert scores[1] < scores[0] - 0.5

"""Aspects by word beginnings, and the pages that a stalled chain needs next."""

import pytest
from pyspark.sql import functions as F

from reelscope.functions.text import alnum_tokens
from reelscope.operators.aspects import aspect_scores


def test_word_endings_and_several_aspects(spark):
    # Reviews made up for the test.
    rows = [("A", "배우들 연기가 좋다, OST도", 1, 9.0), ("A", "영상미 최고", -1, None), ("A", "명배우", 0, 1.0), ("A", None, 0, 2.0),
            ("B", "ost", 0, None), ("C", "nothing", 1, 5.0)]
    df = spark.createDataFrame(rows, "movie_title string, review_contents string, score int, rating double")
    got = sorted(tuple(r) for r in aspect_scores(df, alnum_tokens(F.col("review_contents"))).collect())
    assert got == [("A", "acting", 1, 0.25, 1.0, 9.0), ("A", "music", 1, 0.25, 1.0, 9.0), ("A", "visuals", 1, 0.25, -1.0, None),
                   ("B", "music", 1, 1.0, 0.0, None)]

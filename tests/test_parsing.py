"""Parsing of displayed times, ratings and release dates."""

import datetime as dt

from pyspark.sql import functions as F

from reelscope.functions.parsing import parse_rating, parse_release_date, parse_review_time
from reelscope.plans.inputs import crawl_time_literal

CRAWL = dt.datetime(2023, 11, 25, 16, 0, 0)


def _times(spark, values, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(v,) for v in values], "raw string")
        out = df.select(parse_review_time(F.col("raw"), crawl_time_literal(CRAWL)).alias("t"))
        return [r.t for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_review_times_in_two_time_zones(spark):
    values = ["3시간전", "20시간전", "2023. 11. 5. 09:07", "2023-11-05 09:07:00", "2023.11.05. 09:07",
              " 2023. 11. 05. 09:07\n", "15분전", "작성 시간 없음", None, "2023. 13. 05. 09:07",
              "2023-02-30 10:00:00", "40시간전"]
    expected = [dt.datetime(2023, 11, 25, 13), dt.datetime(2023, 11, 24, 20), dt.datetime(2023, 11, 5, 9, 7),
                dt.datetime(2023, 11, 5, 9, 7), dt.datetime(2023, 11, 5, 9, 7), dt.datetime(2023, 11, 5, 9, 7),
                None, None, None, None, None, dt.datetime(2023, 11, 24, 0)]
    assert _times(spark, values, "UTC") == expected
    assert _times(spark, values, "Asia/Seoul") == expected


def test_ratings(spark):
    values = ["10", " 7\n", " 7 ", "평점 없음", "NaN", None, "Infinity", "7.5", "1e3", ""]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r.x for r in df.select(parse_rating(F.col("raw")).alias("x")).collect()]
    assert got == [10.0, 7.0, 7.0, None, None, None, None, 7.5, None, None]


def test_release_dates(spark):
    values = ["20231101", "20231341", "", " 20231101", "2023-11-01", "20231101.0", None, "20230229"]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r.x for r in df.select(parse_release_date(F.col("raw")).alias("x")).collect()]
    assert got == [dt.date(2023, 11, 1)] + [None] * 7


def test_small_column_functions(spark):
    from reelscope.functions.text import absolute_url, default_if_absent, join_tokens, rewrite_url, strip_ws
    df = spark.createDataFrame([("/m?main?x", None, " 　a \n")], "h string, p string, s string")
    r = df.select(absolute_url(F.col("h"), "https://x").alias("a"), rewrite_url(F.col("h"), "main?", "grade?").alias("b"),
                  default_if_absent(F.col("p"), "평점 없음").alias("c"), strip_ws(F.col("s")).alias("d"),
                  join_tokens(F.array(F.lit("a"), F.lit("b"))).alias("e"), absolute_url(F.col("p"), "x").alias("f")).first()
    assert tuple(r) == ("https://x/m?main?x", "/m?grade?x", "평점 없음", "a", "a b", None)

"""Unusual but valid values: each case once failed or was altered on its way through a job."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelscope.functions.parsing import parse_rating, parse_review_time, start_of_hour
from reelscope.operators.ratings import rating_bucket
from reelscope.plans import text
from reelscope.session import fresh_dir
from reelscope.sources import catalog_files
from reelscope.sources.csv_io import read_csv, write_csv


def one(spark, column):
    return spark.range(1).select(column.alias("x")).first()["x"]


def test_ratings(spark):
    assert one(spark, parse_rating(F.lit("9" * 400))) is None
    assert one(spark, rating_bucket(parse_rating(F.lit("99999999999")))) == -1
    assert one(spark, rating_bucket(F.lit(9.5))) == 10


def test_hours(spark):
    crawled = dt.datetime(2023, 11, 25, 16)
    got = one(spark, parse_review_time(F.lit("1500000시간전"), F.lit(crawled).cast("timestamp_ntz")))
    assert got == crawled - dt.timedelta(hours=1_500_000)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hour = one(spark, start_of_hour(F.expr("timestamp_ntz'2023-03-12 02:30:15.25'")).cast("string"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2023-03-12 02:00:00"


def test_catalog_records(spark):
    long_field = 'a,"\n' * 250_000
    csv = f'영화명,제작국가,장르\n,a,b\n"{long_field.replace(chr(34), chr(34) * 2)}","",c\r\n\n'
    catalog_files.enable_code_pages(spark)
    df = spark.createDataFrame([(1, "f", csv.encode())], "file_id int, file_name string, content binary")
    rows, _ = catalog_files.parse_catalog_files(df)
    assert [(r["title"], r["nation"], r["genre"]) for r in rows.collect()] == [(None, "a", "b"), (long_field, None, "c")]


def test_csv_keeps_edge_spaces(spark):
    values = [" lead", "trail ", "tab\t", 'q"x, y']
    path = write_csv(spark.createDataFrame([(v,) for v in values], "v string"), fresh_dir(spark, "csv"))
    assert sorted(r["v"] for r in read_csv(spark, path).collect()) == sorted(values)


def test_heavy_tokens_include_punctuation(spark, small_tables):
    counts = Counter(r["t"] for r in text._current(spark, small_tables).select(F.explode(text._every_token()).alias("t")).collect())
    least = 0.001 * sum(counts.values())
    got = {r["token"]: r["est_count"] for r in text.heavy_hitter_tokens(spark, small_tables).collect()}
    assert got == {t: n for t, n in counts.items() if n >= least}
    assert any(not t.isalnum() for t in got)


def _same(spark, a, b):
    a, b = spark.read.parquet(a), spark.read.parquet(b)
    return a.count() == b.count() and a.exceptAll(b).count() == 0

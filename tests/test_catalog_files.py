"""Catalog files in four encodings decode to the same rows; CSV round trips."""

import codecs
import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from reelscope.operators import catalog
from reelscope.sources import catalog_files
from reelscope.sources.csv_io import read_csv, write_csv
from reelscope.sources.tables import CATALOG_FILES

# A catalog file made up for the test, written below in several encodings.
TEXT = '영화명,개봉일,제작연도\r\n똠방각하,20231101,1990\r\n"a ""b""\nc",20231102,x\r\n\r\n'


def _files(spark):
    enc = [("cp949", TEXT), ("utf-8", TEXT), ("utf-8-sig", TEXT), ("utf-16", TEXT),
           ("utf-8", "제목,개봉일\n똠,1\n")]
    rows = [(i, f"f{i}.csv", bytearray(codecs.encode(t, e)), dt.datetime(2023, 1, 1)) for i, (e, t) in enumerate(enc)]
    return spark.createDataFrame(rows, "file_id long, file_name string, content binary, received_at timestamp_ntz")


def test_encodings_detected(spark):
    catalog_files.enable_code_pages(spark)
    got = {r.file_id: r.encoding for r in catalog_files.file_encodings(_files(spark)).collect()}
    assert got == {0: "MS949", 1: "UTF-8", 2: "UTF-8-BOM", 3: "UTF-16LE-BOM", 4: "UTF-8"}


def test_every_encoding_reads_back(spark):
    catalog_files.enable_code_pages(spark)
    rows, rejected = catalog_files.parse_catalog_files(_files(spark))
    got = sorted((r.file_id, r.title, r.production_year) for r in rows.collect())
    expected = sorted((i, t, y) for i in range(4) for t, y in (("똠방각하", 1990), ('a "b"\nc', None)))
    assert got == expected
    assert [r.file_id for r in rejected.collect()] == [4]


def test_stray_marks_stay_in_their_field(spark):
    # Records made up for the test, with quotation marks at the start, in the middle and at the end of fields.
    fields = ['5" 디스크', '"a, ""b""\r\nc"', 'x"', '"q"tail', '"q"ta"il', '""', '"""x"""', 'a""b', '" "', "plain"]
    text = "영화명,장르\r\n" + "".join(f"{a},{b}\r\n" for a in fields for b in fields) + '"open, ""end'
    rows, _ = catalog_files.parse_catalog_files(spark.createDataFrame(
        [(1, "f.csv", bytearray(text.encode()), dt.datetime(2023, 1, 1))], CATALOG_FILES))
    want = [(r + [""])[:2] for r in list(csv.reader(io.StringIO(text, newline="")))[1:] if r]
    got = [[r.title or "", r.genre or ""] for r in rows.collect()]
    assert got == want and len(got) == 101


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("똠,\"x\"\ny", 1.0 / 3.0, dt.date(2023, 1, 2)), (None, None, None)],
                               "s string, d double, day date")
    path = write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_catalog_history_and_current(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    rows = [("m1", "A", "20231101", t1), ("m1", "A", "20231101", t1), ("m1", "A", "20231201", t2),
            ("m2", "B", None, t1), ("m2", "B", None, t2)]
    df = spark.createDataFrame(rows, "movie_code string, title string, release_date string, updated_at timestamp_ntz")
    for c, t in (("title_en", "string"), ("production_year", "int"), ("nation", "string"), ("genre", "string"),
                 ("grade", "string"), ("runtime_min", "int")):
        df = df.withColumn(c, F.lit(None).cast(t))
    cur = {r.movie_code: (r.release_date, r.updated_at) for r in catalog.current_listings(df).collect()}
    assert cur == {"m1": ("20231201", t2), "m2": (None, t2)}
    hist = sorted((r.movie_code, r.release_date, r.valid_from, r.valid_to, r.current)
                  for r in catalog.release_date_history(df).collect())
    assert hist == [("m1", "20231101", t1, t2, False), ("m1", "20231201", t2, None, True), ("m2", None, t1, None, True)]
    twice = catalog.upsert_current(catalog.upsert_current(None, df), df)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, catalog.current_listings(df).collect()))


def test_comment_upsert_is_idempotent(spark):
    from reelscope.operators import crawls
    t1, t2 = dt.datetime(2023, 11, 25, 16), dt.datetime(2023, 11, 26, 16)
    rows = [(1, "l", "A", "old", "5", "1시간전", t1), (1, "l", "A", "new", "5", "1시간전", t2),
            (2, "l", "A", None, "5", "1시간전", t1), (2, "l", "A", "x", "5", "1시간전", t1)]
    df = spark.createDataFrame(rows, "comment_id long, link string, movie_title string, review_contents string, "
                                     "review_rating string, review_timestamp string, crawled_at timestamp_ntz")
    once = crawls.upsert_comments(None, df)
    twice = crawls.upsert_comments(once, df)
    assert sorted((r.comment_id, r.review_contents) for r in once.collect()) == [(1, "new"), (2, "x")]
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))

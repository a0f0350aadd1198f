"""The consolidated review table and the fact table, worked out again in plain Python."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import html_dom
from reelscope.operators.catalog import current_listings
from reelscope.plans import reviews
from reelscope.sources.tables import read_table

COLUMNS = ("comment_id", "link", "movie_title", "review_contents", "review_rating", "review_timestamp", "crawled_at")


def expected(spark, tables):
    """Latest row of every comment, as tuples in the order of ``COLUMNS``."""
    rows = [tuple(r[c] for c in COLUMNS) for r in read_table(spark, tables, "movie_reviews").collect()]
    for page in read_table(spark, tables, "page_snapshots").where("kind = 'reviews' AND status < 400 AND html IS NOT NULL").collect():
        title = html_dom.detail_facts(page.html, [])[0]
        for _, item, text, rating, time in html_dom.review_items(page.html):
            if re.fullmatch(r"c[0-9]+", item) and int(item[1:]) < 2 ** 63 and (text, rating, time) != (None,) * 3:
                rows.append((int(item[1:]), page.key, "영화 제목 없음" if title is None else title, text, rating, time, page.fetched_at))
    low = lambda value: (value is not None, value or "")
    order = lambda r: (r[6], low(r[3]), low(r[4]), low(r[5]), low(r[1]), low(r[2]))
    latest = {}
    for row in rows:
        if row[0] not in latest or order(row) > order(latest[row[0]]):
            latest[row[0]] = row
    return latest


def as_dict(df):
    rows = [tuple(r[c] for c in COLUMNS) for r in df.collect()]
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_fact_table_keeps_every_comment_and_guesses_no_film(spark, odd_tables):
    norm = lambda title: re.sub(r"\s+", " ", unicodedata.normalize("NFKC", title).strip())
    films = defaultdict(list)
    for r in current_listings(read_table(spark, odd_tables, "film_catalog")).where("title IS NOT NULL").collect():
        films[norm(r.title)].append(r.movie_code)
    want = expected(spark, odd_tables)
    rows = reviews.review_fact_table(spark, odd_tables).collect()
    assert Counter(r.comment_id for r in rows) == Counter(list(want))
    for r in rows:
        codes = films.get(norm(r.movie_title), [])
        assert (r.movie_title, r.n_films, r.movie_code) == (want[r.comment_id][2], len(codes), codes[0] if len(codes) == 1 else None)
        days = (r.review_time.date() - r.release_day).days if r.review_time and r.release_day else None
        assert r.days_from_release == days
        assert r.release_day is None or r.movie_code is not None
    assert {0, 1, 2} <= {min(r.n_films, 2) for r in rows}


def test_fact_table_merges_comments_once(spark, odd_tables):
    plan = reviews.review_fact_table(spark, odd_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS latest#") == 1

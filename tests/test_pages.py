"""Page extraction and link resolution on hand-built pages, checked against html.parser."""

import datetime as dt

import html_dom
from reelscope.sources import snapshots

T0 = dt.datetime(2023, 11, 20, 10, 0)

# The pages below are made up for the test.
REVIEW_PAGE = """<ul><li id="c1"><div class="ratings rating_10">10</div><p class="desc_txt"> good <b>fun</b> &amp; more </p><span class="txt_date">3시간전</span></li>
<li id="c2"><div class="ratings">4</div><span class="txt_date">2023. 11. 05. 09:07</span></li>
<li id="c3"><div class="ratings">7</div><p class="desc_txt"></p><span class="txt_date">15분전</span></li>
<li id="menu">Home</li><li data-id="x">ignored</li></ul>
<script>var s = '<li id="fake">x</li>';</script><!-- <li id="hidden">y</li> -->"""

SEARCH_PAGE = """<ul class="menu"><li>ignored</li></ul>
<ul class="list_searchresult"><li><strong class="tit_item"><a class="link_tit" href="/moviedb/main?movieId=1"> A </a></strong></li><li>no anchor</li>
<li><strong class="tit_item"><a href="/moviedb/main?movieId=2" class="x link_tit"><b>A</b> &amp; B</a></strong></li></ul>"""

DETAIL_PAGE = """<h3 class="tit_movie"><span class="txt_tit">A</span><span class="txt_tag">Eng</span></h3>
<dl><dt>장르</dt><dd>드라마</dd><dt>국가 </dt><dd>미국</dd><dt>국가</dt><dd>&nbsp; 한국 </dd></dl>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id long, kind string, key string, status int, html string, fetched_at timestamp_ntz")


def test_latest_usable_and_failed(spark):
    rows = [(1, "detail", "k1", 200, "<p>old</p>", T0), (2, "detail", "k1", 200, "<p>new</p>", T0 + dt.timedelta(hours=1)),
            (3, "detail", "k1", 503, "<p>err</p>", T0 + dt.timedelta(hours=2)),
            (4, "detail", "k2", None, None, T0), (5, "detail", "k2", 404, "<p>nf</p>", T0),
            (6, "search", "k1", 200, "<p>s</p>", T0), (7, "search", "k1", 200, "<p>t</p>", T0)]
    df = _pages(spark, rows)
    latest = {(r.kind, r.key): r.snapshot_id for r in snapshots.latest_usable(df).collect()}
    assert latest == {("detail", "k1"): 2, ("search", "k1"): 7}
    failed = {(r.kind, r.key): (r.last_status, r.attempts, r.ever_succeeded) for r in snapshots.failed_pages(df).collect()}
    assert failed == {("detail", "k1"): (503, 3, True), ("detail", "k2"): (404, 2, False)}


def _search(title, items):
    lis = "".join(f'<li><strong class="tit_item"><a class="link_tit" href="/moviedb/main?movieId={i}">{t}</a></strong></li>'
                  for t, i in items)
    return f'<ul class="list_searchresult">{lis}</ul>'


def _detail(title, country):
    return f'<h3 class="tit_movie"><span class="txt_tit">{title}</span></h3><dl><dt>국가</dt><dd>{country}</dd></dl>'

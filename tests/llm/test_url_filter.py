"""URL rules and host trust on small built link graphs."""

import random
from collections import defaultdict

import pytest

from reelscope.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

RULES = [UrlRule(BLOCK, "bad.test/"), UrlRule(ALLOW, "ok.bad.test/fine/"), UrlRule(ALLOW, "good.test/")]


def link(url):
    return f'<a href="{url}">x</a>'


def test_rules_and_propagation(spark):
    pages = [
        (1, "http://Bad.TEST/x?y#z", "", 0), (2, "http://www.ok.bad.test/fine/1", "", 0), (3, "http://notbad.test/", "", 0),
        (4, "http://farm.test/", link("http://bad.test/1") + link("https://bad.test/2"), 0),
        (5, "http://friend.test/", link("http://bad.test/") + link("http://good.test/"), 0),
        (6, "http://good.test/a", link("http://friend.test/b"), 0), (7, None, None, 0), (8, "no scheme", "", 0),
        (9, "http://x.bad.test", "", 0), (9, "http://x.bad.test", "", 0)]
    df = spark.createDataFrame(pages, "page_id int, url string, html string, host int")
    rows = filter_urls(df, RULES).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == len(pages)
    assert got[1] == ("bad.test", "/x", "bad.test/", BLOCK)
    assert got[2] == ("www.ok.bad.test", "/fine/1", "ok.bad.test/fine/", ALLOW)
    assert got[3][2:] == (None, ALLOW)
    assert got[4][2:] == (None, BLOCK)
    assert got[5][2:] == (None, ALLOW)
    assert got[7] == got[8] == ("", "", None, ALLOW)
    assert got[9][:3] == ("x.bad.test", "", None)


def test_no_pages(spark):
    assert filter_urls(spark.createDataFrame([], "page_id int, url string, html string"), RULES).count() == 0


def page_rank(seeds, links, damping, rounds=100):
    """What reaches each host when every host splits what it gets among its links."""
    total, moving = dict(seeds), dict(seeds)
    for _ in range(rounds):
        arriving = defaultdict(float)
        for host, score in moving.items():
            for to in links[host]:
                arriving[to] += damping * score / len(links[host])
        moving = arriving
        for host, score in arriving.items():
            total[host] += score
    return total


def test_scores_equal_plain_page_rank(spark):
    rng = random.Random(3)
    hosts = ["good.test", "bad.test", *[f"h{i}.test" for i in range(25)]]
    links = {h: {to for to in rng.sample(hosts, rng.randrange(6)) if to != h} for h in hosts}
    links["good.test"] = {h for h in hosts if h != "good.test"}
    back = {h: {other for other in hosts if h in links[other]} for h in hosts}
    pages = [(i, f"http://{h}/", "".join(link(f"http://{to}/") for to in sorted(links[h]))) for i, h in enumerate(hosts)]
    got = filter_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), RULES).collect()
    for kind, seed, graph in (("trust", "good.test", links), ("distrust", "bad.test", back)):
        flow = page_rank({h: float(h == seed) for h in hosts}, graph, 0.5)
        visits = page_rank(dict.fromkeys(hosts, 1.0), graph, 0.5)
        for r in got:
            reached = visits[r["host"]] - (r["host"] not in ("good.test", "bad.test"))
            assert r[kind] == pytest.approx(flow[r["host"]] / reached if reached else 0, abs=2e-3)


def test_trust_is_divided_among_links(spark):
    names = [f"h{i}.test" for i in range(50)]
    pages = [(0, "http://good.test/", "".join(link(f"http://{n}/") for n in names)), (1, "http://other.test/", link("http://h0.test/")),
             (2, "http://h0.test/", "")]
    got = {r["host"]: r["trust"] for r in filter_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), RULES).collect()}
    # Of 1 + 1/50 links that reach h0, the allowed host gives a fiftieth.
    assert got["h0.test"] == pytest.approx((1 / 50) / (1 + 1 / 50), abs=1e-6)

"""Verdicts on web addresses, their rules and their aliases."""

from __future__ import annotations

from stakelens.llm.url_filter import judge_addresses, page_aliases

RULES = [("bad.org", "/", "block"), ("Bad.org", "/ok/", "allow"), ("shop.com", "/x", "block"), ("org", "/free", "allow")]
PAGES = "page_id long, url string, html string, verdict string, rule string"


def judged(spark, pages: list[tuple], redirects: list[tuple] = ()) -> dict:
    table = spark.createDataFrame([(i, url, html, "v", "r") for i, url, html in pages], PAGES)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_addresses(table, rules, spark.createDataFrame(list(redirects), "url string, target string")).collect()
    assert len(rows) == len(pages)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_rules(spark):
    found = judged(spark, [
        (1, "http://a.BAD.org/p?q=/ok/#x", None), (2, "https://bad.org/ok/1", ""), (3, "http://notbad.org/", None), (4, "http://bad.org", None),
        (5, None, None), (6, "bad.org/", None), (7, "http://shop.com/xyz", None), (8, "http://Ä.shop.com?u=http://bad.org/", None),
        (9, "http://bad.org/free", None), (9, "http://bad.org/free", None),
    ])
    assert found == {
        1: ("a.bad.org", "/p", "bad.org/", "block"), 2: ("bad.org", "/ok/1", "Bad.org/ok/", "allow"), 3: ("notbad.org", "/", None, "allow"),
        4: ("bad.org", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("shop.com", "/xyz", "shop.com/x", "block"),
        8: ("Ä.shop.com", "", None, "allow"), 9: ("bad.org", "/free", "org/free", "allow"),
    }


def test_blocks_reach_aliases_over_several_steps(spark):
    link = '<html><LINK href="//bad.org/1?a=1&amp;b=2" rel=canonical></html>'
    pages = [(1, "http://one.com/1#top", link), (2, "http://two.com/2", None), (3, "http://three.com/3", None), (4, "http://four.com/4", None), (5, "http://bad.org/ok/5", None)]
    redirects = [("http://TWO.com/2#a", "http://one.com/1"), ("http://two.com/2", "http://one.com/1"), ("http://three.com/3", "http://four.com/4"), (None, "http://one.com/1")]
    # An explicit rule stands, and keeps its aliases from being blocked.
    redirects += [("http://bad.org/ok/5", "http://four.com/4"), ("http://four.com/4", "http://bad.org/4")]
    verdicts = {i: row[3] for i, row in judged(spark, pages, redirects).items()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_links_inside_pages(spark):
    pages = [
        ("https://a.com/x/y?z", '<link rel="stylesheet" href="s.css"><link rel="canonical" href="../w">'), ("https://a.com", "<link rel='canonical' href='w'>"),
        ("https://a.com/x", '<meta http-equiv="Refresh" content="0; URL=/new">'), ("https://a.com/p", "<p>canonical</p>"), ("https://a.com/q", None), (None, ""),
    ]
    found = page_aliases(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {tuple(r) for r in found} == {("https://a.com/x/y?z", "https://a.com/x/../w"), ("https://a.com", "https://a.com/w"), ("https://a.com/x", "https://a.com/new")}


def test_no_pages(spark):
    assert judged(spark, []) == {}

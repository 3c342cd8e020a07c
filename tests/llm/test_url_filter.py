"""URL rules by their definition, and verdicts of unseen URLs."""

from __future__ import annotations

import random

from sluice.llm.url_filter import judge_urls

RULES = {"org/": "allow", "news.org/ads/": "block", "com/a": "block"}


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").selectExpr("*", "'x' as host")
    return {r.page_id: r for r in judge_urls(pages, RULES).collect()}


def test_hosts_paths_and_rules(spark):
    cases = {
        "https://News.ORG/Ads?x=/ads/": ("news.org", "/Ads", "org/"),
        "http://www.news.org/ads/1#top": ("www.news.org", "/ads/1", "news.org/ads/"),
        "x://a.com/ab://c": ("a.com", "/ab://c", "com/a"),
        "http://a.org": ("a.org", "", None),
        "http://xorg/": ("xorg", "/", None),
        "http://b.com/b\nc": ("b.com", "/b\nc", None),
        "no scheme.org/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    got = judged(spark, cases)
    for k, (url, expected) in enumerate(cases.items()):
        assert (got[k].host, got[k].path, got[k].rule) == expected, url
        assert got[k].verdict == RULES.get(got[k].rule, got[k].verdict) and got[k].verdict in ("allow", "block")


def test_models_judge_by_resemblance(spark):
    rng = random.Random(1)
    name = lambda letters: "".join(rng.choice(letters) for _ in range(12))
    urls = ([f"http://{name('abcde')}.org/{name('abcde')}" for _ in range(300)]
            + [f"http://{name('uvwxyz')}.com/a{name('uvwxyz')}" for _ in range(300)]
            + [f"http://{name('abcde')}.net/{name('abcde')}" for _ in range(50)]
            + [f"http://{name('uvwxyz')}.net/{name('uvwxyz')}" for _ in range(50)] + ["http://q.net/" + "ab" * 20_000])
    got = judged(spark, urls)
    assert all(got[k].verdict == "allow" for k in range(600, 650))
    assert all(got[k].verdict == "block" for k in range(650, 700))
    assert got[700].verdict == "allow"


def test_no_pages(spark):
    assert judged(spark, []) == {}

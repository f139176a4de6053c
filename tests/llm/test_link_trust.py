"""URL filters: rules against a plain search, and trust against a plain power iteration."""

from __future__ import annotations

import re

import pytest

from windrose.llm import link_trust

RULES = [("allow", "good.org", "/"), ("block", "good.org", "/bad/"), ("block", "spam.net", "/"), ("allow", "net", "/ok")]


def judged(spark, rows, rules=RULES):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as host", "'y' as rule")
    return {r.page_id: r for r in link_trust.judge_urls(pages.repartition(3), rules).collect()}


def test_hosts_paths_and_the_longest_rule(spark):
    urls = [
        "https://WWW.Good.org/bad/x?q=/ok", "http://good.org/badly", "http://notgood.org/", "http://a.b.spam.net/okay", "http://spam.net",
        "http://spam.net?x://y", None, "no scheme/bad/", "://", "http://x.net/ok#z", "HTTP://GOOD.ORG#bad", "ftp://good.org/bad/\nline",
    ]  # fmt: off
    found = judged(spark, [(i, url, None) for i, url in enumerate(urls)])
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0].lower()
        path = re.match("[^?#]*", rest[len(host) :])[0]
        fits = [(len(h + p), h + p, v) for v, h, p in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, max(fits)[1] if fits else None)
        if fits:
            assert found[i].verdict == max(fits)[2]
    assert [found[i].verdict for i in (6, 7, 8)] == ["allow"] * 3


def test_links_decide_for_hosts_without_rules(spark):
    def link(*hosts):
        return "".join(f"<a HREF='https://{h}/x'>.</a> <img src=//{h}>" for h in hosts)

    rows = [
        (1, "http://good.org/", link("friend.com", "good.org")),
        (2, "http://friend.com/", link("cousin.com")),
        (3, "http://farm.info/", link("spam.net")),  # made-up spam farm: it links to a blocked host
        (4, "http://hub.info/", link("farm.info")),
        (5, "http://cousin.com/", "<a href='/local'>"),
        (6, "http://lonely.dev/", None),
        (7, "http://www.farm.info/", ""),
        (8, "http://spam.net/", ""),
    ]
    found = judged(spark, rows)
    assert {i: r.verdict for i, r in found.items()} == {
        1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "block", 8: "block",
    }  # fmt: off
    assert found[6].trust == found[6].distrust == 0 and found[2].trust > found[5].trust > 0


def test_scores_equal_a_plain_iteration(spark):
    links = [("trust", "a", "b", 3), ("trust", "a", "c", 1), ("trust", "b", "a", 2), ("trust", "c", "d", 1), ("distrust", "b", "a", 1)]
    seeds = [("trust", "a", 1.0), ("distrust", "b", 0.5)]
    got = link_trust.spread(
        spark.createDataFrame(links, "kind string, source string, target string, n long"),
        spark.createDataFrame(seeds, "kind string, host string, score double"),
    )
    base = {(k, h): 0.15 * s for k, h, s in seeds}
    want = dict(base)
    for _ in range(link_trust.PASSES):
        moved = dict(base)
        for k, s, t, n in links:
            share = n / sum(m for k2, s2, _, m in links if (k2, s2) == (k, s))
            moved[k, t] = moved.get((k, t), 0) + 0.85 * share * want.get((k, s), 0)
        want = moved
    assert {(r.kind, r.host): r.score for r in got.collect()} == pytest.approx({k: v for k, v in want.items() if v})


def test_repeated_pages_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/ok", None)] * 3 + [(None, None, None)], "page_id long, url string, html string")
    assert link_trust.judge_urls(pages, RULES).count() == 4
    assert link_trust.judge_urls(pages.limit(0), RULES).count() == 0
    assert link_trust.judge_urls(pages, [("allow", "a.net", "/")]).where("verdict = 'allow'").count() == 4

"""Hosts, paths and listed rules against plain Python; learned templates on made-up hosts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from marquee.llm import url_filter as U
from marquee.llm.queries import page_labels

BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]
URLS = [None, "", "no scheme", "http://EXAMPLE.com/de/x?q=1", "http://a.example.com/de", "https://example.net/en/1#top",
        "https://example.net/EN/1", "ftp://net", "ftp://planet/x", "x://y.org/fr/", "x://org/fr/a?b", "http://É.NET/ü",
        "a://b://c/d", "http:///path", "http://h?x://y/z", "http://example.com:80/de/x", "http://h/a\nb/c"]


def parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    return re.sub("[A-Z]", lambda m: m.group().lower(), host), path


def rule_of(host: str, path: str) -> str | None:
    fitting = [r for r in BLOCK + ALLOW if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
               and path.startswith(r[r.index("/"):])]
    return max(fitting, key=len, default=None)


def no_labels(spark):
    return spark.createDataFrame([], "page_id long, bad boolean")


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("host", F.lit("extra")).withColumn("n", F.lit(1))
    got = {r.page_id: r for r in U.judge_urls(pages, no_labels(spark), BLOCK, ALLOW).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = parts(url)
        rule = rule_of(host, path)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        if rule:
            assert got[i].verdict == ("block" if rule in BLOCK else "allow")


def test_templates_learn_which_branches_are_bad(spark):
    rows = [(i, f"http://shop.example/{'ads' if i % 3 == 0 else 'news'}/{i}/view") for i in range(900)]
    rows += [(5000 + i, f"http://other.example/{i}") for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(0, 900, 5)], "page_id long, bad boolean")
    got = U.judge_urls(pages, labels, [], []).collect()
    assert {r.template for r in got} == {"/ads/*/view", "/news/*/view", "/*"}
    assert all((r.verdict == "block") == r.template.startswith("/ads") for r in got)


def test_a_bad_section_is_blocked_on_hosts_of_any_size(spark):
    rows = [(i, f"http://small.example/{'ads' if i < 40 else 'news'}/{i}") for i in range(200)]
    rows += [(1000 + i, f"http://large.example/{'ads' if i < 40 else f'part{i % 60}'}/{i}") for i in range(6000)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 1000 < 40 and i < 1040) for i, _ in rows[::2]], "page_id long, bad boolean")
    got = U.judge_urls(pages, labels, [], []).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {*range(40), *range(1000, 1040)}


def test_deep_sections_have_their_own_verdicts(spark):
    rows = [(i, f"http://deep.example/a/b/c/d/e/f/g/{'ads' if i % 3 == 0 else 'news'}/{i}") for i in range(300)]
    rows.append((300, "http://deep.example" + "/x" * 2000))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(300)], "page_id long, bad boolean")
    got = {r.page_id: r.verdict for r in U.judge_urls(pages, labels, [], []).collect()}
    assert got == {i: "block" if i % 3 == 0 and i < 300 else "allow" for i in range(301)}


def test_pages_take_the_labels_of_the_documents_they_hold(spark):
    urls = ["http://a.example/en/11?page=2", "http://a.example/en/12.html", "http://a.example/de/13/#top", "http://a.example/en/about",
            "http://a.example/en/99999999999999999999", None, "http://a.example/en/14"]
    pages = spark.createDataFrame(list(enumerate(urls, 11)), "page_id long, url string")
    labels = spark.createDataFrame([(11, 0), (12, 1), (13, 0), (14, None), (15, 0), (16, 0)], "doc_id long, quality int")
    assert sorted(map(tuple, page_labels(pages, labels).collect())) == [(11, True), (12, False), (13, True)]


def test_repeated_rows_labels_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "a://b/c"), (1, "a://b/c"), (None, "a://b/c"), (2, None)], "page_id long, url string")
    labels = spark.createDataFrame([(1, True), (1, False), (None, True), (2, None)], "page_id long, bad boolean")
    assert U.judge_urls(pages, labels, BLOCK, ALLOW).count() == 4
    assert U.judge_urls(pages.limit(0), labels, BLOCK, ALLOW).count() == 0

"""URL rules against a plain search, on made-up urls."""

import random
import re

from pricebars.llm.url_rules import judge_urls


def plain(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_equal_plain_search(spark):
    rng = random.Random(2)
    hosts = ["com", "a.com", "www.a.com", "b.net", "net", "x.b.net", "Org", "c.org"]
    paths = ["", "/", "/en/", "/en", "/en/news/", "/é/"]
    rules = sorted({(h.lower(), p): v for h in hosts for p in paths for v in ["allow", "block"] if rng.random() < 0.3}.items())
    rules = [(h, p, v) for (h, p), v in rules if p]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'M.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'x', 'x/y', '?q=/en/', '#/'])}" for _ in range(400)]
    urls += [None, "", "a.com/en/", "://", "x://a.com", "HTTP://A.COM/EN/", "http://a.com/en/://b.net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string").repartition(3)
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: tuple(r[1:]) for r in judge_urls(pages, listed).collect()}
    assert found == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}

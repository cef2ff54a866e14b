import random
import re
from collections import Counter

import pytest

from sluice.llm import url_filter
from sluice.llm.url_filter import UrlRule, build_trie, judge_urls, match

RULES = [
    UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"), UrlRule("block", "a.com", "/fr/x"),
]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


@pytest.mark.parametrize("sent", [url_filter.MAX_RULES, 3])
def test_matches_brute_force(spark, monkeypatch, sent):
    monkeypatch.setattr(url_filter, "MAX_RULES", sent)
    draw = random.Random(6)
    hosts = ["org", "example.org", "WWW.Example.ORG", "notexample.org", "com", "a.com", "b.a.com", "xa.com", "org.net", "", "example.org:80"]
    paths = ["", "/", "/es", "/es/", "/es/1", "/en/12", "/en/2", "/fr/x1", "/fr/", "/de/?q=/es/", "/fr#top", "?u=http://x.org/", "//es/"]
    urls = [f"{draw.choice(['http', 'https'])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "example.org/es/", "://", "a\nb://org/\nc", "mailto:a@b.org"]
    pages = spark.createDataFrame([(u, "x") for u in urls + urls[:5]], "url string, host string")
    got = [(r.doc.url, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()]
    key = lambda row: tuple(map(str, row))
    assert sorted(got, key=key) == sorted(((u, *plain(u)) for u in urls + urls[:5]), key=key)


def test_a_block_rule_wins_over_the_same_allow_rule():
    both = [UrlRule("block", "x.org", "/a"), UrlRule("allow", "x.org", "/a")]
    assert match(build_trie(both), "x.org", "/ab").verdict == "block"
    assert match(build_trie([]), "x.org", "/ab") is None


def test_trie_and_join_agree_on_random_rules(spark, monkeypatch):
    draw = random.Random(8)
    host = lambda: ".".join(draw.choices(["a", "b", "com"], k=draw.randint(1, 3)))
    path = lambda: "".join(draw.choices(["/", "x", "y", "/x"], k=draw.randint(0, 5)))
    rules = [UrlRule(draw.choice(["allow", "block"]), host(), path()) for _ in range(200)]
    pages = spark.createDataFrame([(f"http://{host()}/{path()}",) for _ in range(500)], "url string")
    by_trie = judge_urls(pages, rules).collect()
    monkeypatch.setattr(url_filter, "MAX_RULES", 0)
    assert Counter(judge_urls(pages, rules).collect()) == Counter(by_trie)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0

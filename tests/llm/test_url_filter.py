"""URL rules against regular expressions and a rule-by-rule reading."""

import random
import re

from local_tables import data_root
from text_tables import table  # a fixture

from threadloom.llm.tables import read
from threadloom.llm.url_filter import BLOCKED_PATTERNS, SITE_RULES, SiteRule, WildcardAutomaton, judge_urls, page_verdicts


def _expression(pattern):
    parts = re.split(r"(\*\*|\*)", pattern)
    return re.compile("".join({"*": "[^/]*", "**": ".*"}.get(p, re.escape(p)) for p in parts), re.DOTALL)


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(5)
    patterns = ["".join(rng.choices(["a", "b", "/", "*", "**"], k=rng.randint(0, 12))) for _ in range(150)]
    strings = ["".join(rng.choices("ab/", k=rng.randint(0, 14))) for _ in range(300)] + [""]
    found = WildcardAutomaton(patterns).matches([s.encode() for s in strings])
    for i, s in enumerate(strings):
        for j, p in enumerate(patterns):
            assert found[i, j] == bool(_expression(p).fullmatch(s)), (s, p)


def _judged(url):
    """The verdict by trying one rule after the other."""
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1], match[2]) if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in SITE_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    blocked = any(_expression(p).fullmatch("." + host + path) for p in BLOCKED_PATTERNS)
    return host, path, None, "block" if blocked else "allow"


def test_every_page(spark, sf_dir):
    for folder in (sf_dir, f"{data_root()}/odd"):
        urls = sorted((r.page_id, r.url or "") for r in read(spark, folder, "pages").select("page_id", "url").collect())
        found = sorted(map(tuple, page_verdicts(spark, folder).collect()), key=lambda r: (r[0], r[1] + r[2]))
        want = sorted(((i, *_judged(u)) for i, u in urls), key=lambda r: (r[0], r[1] + r[2]))
        assert found == want


def test_odd_urls(table):
    urls = [
        None, "", "no scheme.com/", "http://", "HTTPS://WWW.Example.COM/en/x?y#z", "http://example.com/EN/", "http://example.com",
        "x://notexample.com/en/", "http://a.net/es/", "http://anet/es/", "http://net/fr/1", "http://b.org/x.com/y", "a\nb://É.com/\n",
        "http://casino-1.org", "http://a.org/casino", "http://a.org?u=http://b.com/", "http://x.com/" + "é" * 50_000, "http://x.com/",
    ]
    pages = table([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = {r[0]: tuple(r[1:]) for r in judge_urls(pages).collect()}
    assert found == {i: _judged(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("page_id < 0")).count() == 0
    own = judge_urls(pages, [SiteRule("block", "com", "/")], []).where("verdict = 'block'").count()
    assert own == sum((_judged(u)[0]).endswith("com") and _judged(u)[1].startswith("/") for u in urls)

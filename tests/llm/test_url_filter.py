"""URL filtering tests. All URLs are synthetic."""

from itertools import product

import pytest

from riskloom.llm.queries import url_verdicts
from riskloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleIndex,
    classify_urls,
    pattern_rule,
    site_rule,
)
from riskloom.sources.literals import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, read_sample_column, with_conflicting_columns
from tests.settings import physical_plan

SITES = {
    ("net", "/"): BLOCK,
    ("example.net", "/en/"): ALLOW,
    ("example.com", "/de/"): BLOCK,
    ("org", "/fr/"): ALLOW,
}
RULES = [site_rule(verdict, *site) for site, verdict in SITES.items()]
VERDICTS = {rule.name: rule.verdict for rule in RULES}
EDGE_CASE_URLS = [
    None,
    None,
    "",
    "example.net/en/",
    "://",
    "http://a.net",
    "http://net/",
    "http://internet/",
    "HTTP://WWW.Example.NET/en/x",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://example.net?to=/en/",
    "http://a.com/b.net/#://c.org/fr/",
    "http://É\n.example.com/de/?a#b",
    f"http://{'a.' * 50_000}org/fr/{'b' * 50_000}",
]


def expected(url):
    rule = brute_force.longest_matching_site(url, list(SITES))
    return *brute_force.host_and_path(url), rule, VERDICTS.get(rule, ALLOW)


def test_edge_case_urls_match_longest_site_rule_without_shuffle(spark):
    pages = with_conflicting_columns(
        create_local_df(spark, zip(EDGE_CASE_URLS), "url string")
    )
    classified_df = classify_urls(pages, RULES)
    assert to_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == to_multiset(map(expected, EDGE_CASE_URLS))
    assert classified_df.columns == pages.columns and "Exchange" not in physical_plan(
        classified_df
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(create_local_df(spark, [], "url string"), RULES).collect() == []
    )
    classified_df = classify_urls(
        create_local_df(spark, [("http://a.b/",)], "url string"), [], default=BLOCK
    )
    assert classified_df.first()[-2:] == (None, BLOCK)


@pytest.mark.parametrize(
    ("line", "fitting", "other"),
    [
        ("||ads.example.com^", "m.ads.example.com/x", "bads.example.com/x"),
        ("||ads.example.com^", "ads.example.com", "ads.example.com.au/"),
        ("/banners/*.gif", "a.com/Banners/1/2.GIF?x", "a.com/2.gif/banners/"),
        (".exe|", "a.com/b.exe.exe", "a.com/b.exe?c"),
        ("^id=", "a.com/?x=1&id=2", "a.com/?uid=2"),
        ("track", "a.com/soundtracks", "a.com/trac/k"),
    ],
)
def test_adblock_pattern_syntax(line, fitting, other):
    index = RuleIndex([pattern_rule(line)], {})
    assert index.deciding(fitting) and not index.deciding(other)


def test_indexed_lookup_matches_full_scan():
    lines = ["".join(parts) for parts in product(["", "||"], *["ab.*^"] * 3, "|b")]
    urls = ["".join(parts) for parts in product(["a", "B", ".", "/"], repeat=4)]
    for rule in map(pattern_rule, lines):
        indexed, full_scan = RuleIndex([rule], {}), RuleIndex(
            [rule._replace(tokens=())], {}
        )
        assert all(
            bool(indexed.deciding(url)) == bool(full_scan.deciding(url)) for url in urls
        )


def test_candidates_include_only_rules_indexed_by_url_tokens():
    rules = [pattern_rule(f"||shop{number}.example.com^") for number in range(1000)]
    index = RuleIndex(rules, {"example": 500, "com": 900, "shop7": 3})
    assert index.candidates("shop7.example.com/") == [rules[7]]


def test_rule_precedence_is_site_then_exception_then_block():
    rules = [
        pattern_rule("/ads/long/"),
        pattern_rule("@@/ads/"),
        site_rule(BLOCK, "b.io"),
    ]
    index = RuleIndex(rules, {})
    assert index.deciding("a.io/ads/long/") == rules[1]
    assert index.deciding("b.io/ads/long/") == rules[2]
    tied_index = RuleIndex([site_rule(BLOCK, "a.io"), site_rule(ALLOW, "a.io")], {})
    assert tied_index.deciding("a.io").verdict == ALLOW


def test_classifies_sample_pages(spark, samples):
    urls = read_sample_column(samples, "pages", "url")
    rows = url_verdicts(spark, samples).collect()
    assert len(rows) == len(urls) and any(row.pattern for row in rows)
    for row in rows:
        *parts, verdict = expected(urls[row.page_id])
        assert row[1:5] == (*parts, BLOCK if row.pattern else verdict)

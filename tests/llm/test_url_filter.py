"""Tests for URL classification with indexed filter rules."""

import random
import re

from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import create_df
from tickshelf.llm.jobs import SITE_RULES
from tickshelf.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    index_rules,
    classify_urls,
    create_rules_df,
)


def get_url_verdicts(spark, urls, rules):
    pages_df = with_conflicting_columns(
        create_df(spark, [(url,) for url in urls], "url STRING")
    )
    rows = classify_urls(pages_df, create_rules_df(spark, rules)).collect()
    assert len(rows) == len(urls)
    assert_extra_columns_preserved(rows)
    return {row.url: (row.host, row.path, row.rule, row.verdict) for row in rows}


def test_applies_longest_site_rule_with_keyword_fallback(spark, any_slicing):
    long_path = "/x" * 20_000
    expected = {
        "https://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "://net/": ("net", "/", "net/", BLOCK),
        f"x://É.net{long_path}": ("É.net", long_path, "net/", BLOCK),
        "http://example.net?/": ("example.net", "", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://planet/a.net/\n?u=http://b.net/": ("planet", "/a.net/\n", None, ALLOW),
        "http://a.org/fr/casino": ("a.org", "/fr/casino", "org/fr/", ALLOW),
        "http://a.org/?CASINO": ("a.org", "/", "^casino^", BLOCK),
        "http://a.org/casinos": ("a.org", "/casinos", None, ALLOW),
        **dict.fromkeys([None, "", "example.net/casino"], ("", "", None, ALLOW)),
    }
    rules = [*SITE_RULES, Rule.for_keyword(BLOCK, "casino")]
    assert get_url_verdicts(spark, [*expected] * 2, rules) == expected


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_string(fragments, max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(3, max_fragments)))

    def matches(rule, url):
        wildcards = {"*": ".*", "^": r"([^A-Za-z0-9]|^|$)"}
        body = "".join(
            wildcards.get(x, re.escape(x)) for x in rule.pattern.removeprefix("||")
        )
        anchor = r"^([^/?#]*\.)?" if rule.pattern.startswith("||") else ""
        return re.search(anchor + body, url, 0 if rule.match_case else re.IGNORECASE)

    fragments = ["ab", "c", "C", "7", ".", "/", "?", "-", "(", "\\"]
    rules = [
        Rule(
            f"rule {i}",
            rng.choice(["", "||"]) + generate_string([*fragments, "*", "^"], 6),
            rng.choice([ALLOW, BLOCK]),
            rng.randrange(3),
            rng.random() < 0.5,
        )
        for i in range(200)
    ]
    schemeless_urls = {
        f"{generate_string(['ab', 'c', '.'], 4)}/{generate_string(fragments, 9)}"
        for _ in range(500)
    }
    actual = get_url_verdicts(
        spark, [f"http://{url}" for url in schemeless_urls], rules
    )
    for url in schemeless_urls:
        matching_rules = [
            (x.priority, x.verdict, x.name) for x in rules if matches(x, url)
        ]
        _, verdict, name = max(matching_rules, default=(0, ALLOW, None))
        assert actual[f"http://{url}"][2:] == (name, verdict)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = create_df(
        spark, [("com",)] * 3 + [("shop",)] * 2 + [("de",)], "token STRING"
    )
    token_by_pattern = {
        "||shop.com/de/": "de",
        "||shop.com/de": "shop",
        "shop*/com^": "com",
        "*de*": "",
    }
    rules_df = create_rules_df(
        spark, [Rule(pattern, pattern, BLOCK) for pattern in token_by_pattern]
    )
    assert {
        row.name: row.token for row in index_rules(rules_df, tokens_df).collect()
    } == token_by_pattern


def test_empty_rule_set_allows_all_urls(spark):
    assert get_url_verdicts(spark, ["http://a.net/"], []) == {
        "http://a.net/": ("a.net", "/", None, ALLOW)
    }

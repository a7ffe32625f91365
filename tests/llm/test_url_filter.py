"""Test URL rule mining against a brute-force reference, and rule-based URL classification."""

import random
from collections import Counter
from itertools import combinations

import pytest

from hazeline.llm.queries import SITE_RULES, judge_pages
from hazeline.llm.url_filter import classify_urls, mine_rules

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def labels():
    """Label URLs as blocked for host 'spam', host 'free' with path 'win', and 10% of the rest."""
    rng, labelled_urls = random.Random(1), []
    for n in range(400):
        host = rng.choice(["spam", "free", "news", "shop"])
        path = rng.sample(["win", "en", "de", "about"], 2)
        blocked = (
            host == "spam" or (host == "free" and "win" in path) or rng.random() < 0.1
        )
        labelled_urls.append((f"http://{host}.example/{'/'.join(path)}/{n}", blocked))
    return labelled_urls


@pytest.fixture(scope="module")
def rules(table, labels):
    edge_cases = [(None, True), ("http://news.example/", None), *labels[:50]]
    return mine_rules(
        table(LABELLED_URLS_SCHEMA, labels + edge_cases), min_support=0.03
    )


def test_mined_rules_match_minimal_high_confidence_itemsets(labels, rules):
    url_counts, blocked_counts = Counter(), Counter()
    for url, blocked in labels:
        host, path = url.removeprefix("http://").split("/", 1)
        tokens = [f"host:{w}" for w in host.split(".")] + [
            f"path:{w}" for w in path.split("/")
        ]
        itemsets = [frozenset(c) for n in range(1, 6) for c in combinations(tokens, n)]
        url_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = {
        tokens
        for tokens, n in blocked_counts.items()
        if n >= 12 and n / url_counts[tokens] >= 0.9
    }
    expected = {
        tokens: (
            blocked_counts[tokens] / url_counts[tokens],
            blocked_counts[tokens] / 400,
        )
        for tokens in candidates
        if not any(other < tokens for other in candidates)
    }
    mined_rules = {
        frozenset(row.tokens): (row.confidence, row.support) for row in rules.collect()
    }
    assert mined_rules == expected
    assert set(mined_rules) == {
        frozenset(["host:spam"]),
        frozenset(["host:free", "path:win"]),
    }


def test_site_rules_take_precedence_over_mined_rules(table, rules):
    long_path = "/a" * 50_000
    expected = {
        None: ("", "", None, "allow"),
        "spam.net/x": ("", "", None, "allow"),
        "http://A.NET": ("a.net", "", None, "allow"),
        "http://É.Net/?x=/en/": ("É.net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://spam.example.net/en/#://b": (
            "spam.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.com/de/": ("anexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/1": (
            "m.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://Free.org/WIN": ("free.org", "/WIN", None, "block"),
        "http://win.org/free?win": ("win.org", "/free", None, "allow"),
        f"http://spam.org{long_path}": ("spam.org", long_path, None, "block"),
    }
    rows = 2 * [(url, "old", "mine") for url in expected]
    classified_df = classify_urls(
        table("url string, host string, words string", rows), rules, SITE_RULES
    )
    actual = [
        (r.url, r.words, (r.host, r.path, r.rule, r.verdict))
        for r in classified_df.collect()
    ]
    assert Counter(actual) == {
        (url, "mine", fields): 2 for url, fields in expected.items()
    }


def test_mining_finds_rules_in_long_urls_without_combinatorial_explosion(table):
    common_path = "/".join(f"m{n}" for n in range(24))
    suffixes = {"a/n/z": True, "a/n": False, "a/z": False, "n/z": False}
    labels = [
        (f"http://h/{common_path}/{suffix}?{n}", blocked)
        for suffix, blocked in suffixes.items()
        for n in range(10)
    ]
    mined_rules = mine_rules(table(LABELLED_URLS_SCHEMA, labels)).collect()
    assert [rule[:3] for rule in mined_rules] == [
        (["path:a", "path:n", "path:z"], 1, 0.25)
    ]


@pytest.mark.parametrize(("words", "padding"), [("abyz", 0), ("abcxyz", 12)])
def test_mining_finds_rules_of_any_length(table, words, padding):
    common_path = "/".join(f"m{n}" for n in range(padding))
    suffixes = {words: True} | {words.replace(word, ""): False for word in words}
    labels = [
        (f"http://h/{common_path}/{'/'.join(suffix)}?{n}", blocked)
        for suffix, blocked in suffixes.items()
        for n in range(10)
    ]
    mined_rules = mine_rules(table(LABELLED_URLS_SCHEMA, labels)).collect()
    assert [rule[:2] for rule in mined_rules] == [
        ([f"path:{word}" for word in words], 1)
    ]


def test_without_labels_only_site_rules_block(table):
    rules_df = mine_rules(table(LABELLED_URLS_SCHEMA, []))
    pages_df = table("url string", [("http://spam.net/",), ("http://spam.org/",)])
    assert [
        r.verdict
        for r in sorted(classify_urls(pages_df, rules_df, SITE_RULES).collect())
    ] == [
        "block",
        "allow",
    ]
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []


def test_job_classifies_unseen_pages_with_mined_rules(table, labels):
    urls = ["http://spam.com/new", "http://news.com/new", "http://news.net/", None]
    pages_df = table("page_id bigint, url string", enumerate(urls))
    assert sorted(
        judge_pages(pages_df, table(LABELLED_URLS_SCHEMA, labels))
        .drop("confidence")
        .collect()
    ) == [
        (0, "spam.com", "/new", None, "block", "host:spam"),
        (1, "news.com", "/new", None, "allow", None),
        (2, "news.net", "/", "net/", "block", None),
        (3, "", "", None, "allow", None),
    ]


def test_url_matching_no_rule_is_blocked_by_label_but_not_by_hint(table):
    urls = [
        "http://bad.com/",
        "http://bad.org/fr/",
        "http://good.com/",
        "http://odd.com/",
        None,
    ]
    url_labels = [
        (urls[0], False),
        *2 * [(urls[0], True)],
        (urls[1], True),
        (urls[2], False),
    ]
    labels_df = table(LABELLED_URLS_SCHEMA, [*url_labels, (None, True)])
    hints_df = table(LABELLED_URLS_SCHEMA, [(urls[3], True)])
    classified_df = judge_pages(
        table("page_id bigint, url string", enumerate(urls)), labels_df, hints_df
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        "block",
        *4 * ["allow"],
    ]

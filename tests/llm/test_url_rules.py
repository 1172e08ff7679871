"""Tests for URL rule mining and classification. All host names are synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter
from itertools import combinations

import pytest

from reviewmill.llm.queries import URL_LIST
from reviewmill.llm.url_rules import (
    add_host_evidence,
    classify_urls,
    mine_confirmed_rules,
    mine_rules,
    build_seed_labels,
)
from tests.llm.corpus import assert_input_columns_preserved, with_conflicting_columns
from tests.support.frames import collect_multiset, create_df

LIST = "verdict string, host string, path string"
LABELLED = "url string, label int"
PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "tokens array<string>, key string, support bigint, confidence double"


def generate_labelled_url(rng: random.Random, url_id: int) -> tuple[str, set[str], int]:
    """Return a random URL, its tokens and its label. 'free' and 'win' only block a URL in combination."""
    domain = rng.choice(["free", "news", "shop", "bets"])
    tld = rng.choice(["test", "invalid"])
    section = rng.choice(["win", "help", "cart"])
    topic = rng.choice(["a", "b", "c"])
    is_blocked = domain == "bets" or (domain, section) == ("free", "win")
    tokens = {f"host:{domain}", f"host:{tld}", f"path:{section}", f"query:{topic}"}
    return (
        f"https://{domain}.{tld}/{section}/{url_id}?{topic}=1",
        tokens,
        int(is_blocked),
    )


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng = random.Random(12)
    sites = [generate_labelled_url(rng, url_id) for url_id in range(900)]
    train_rows = [
        (url, tokens, label ^ (rng.random() < 0.02))
        for url, tokens, label in sites[:600]
    ]
    match_counts = Counter()
    blocked_counts = Counter()
    for _, tokens, label in train_rows:
        subsets = [
            subset
            for size in range(1, 5)
            for subset in combinations(sorted(tokens), size)
        ]
        match_counts.update(subsets)
        blocked_counts.update(subsets * label)
    rules = {
        rule
        for rule, count in blocked_counts.items()
        if count >= 12 and count / match_counts[rule] >= 0.9
    }
    minimal_rules = {
        rule
        for rule in rules
        if not rules.intersection(combinations(rule, len(rule) - 1))
    }

    rules_df = mine_rules(
        create_df(spark, [(url, label) for url, _, label in train_rows], LABELLED),
        0.02,
        0.9,
    )
    actual = {
        tuple(row.tokens): (row.support, row.confidence) for row in rules_df.collect()
    }
    assert actual == {
        rule: (
            blocked_counts[rule],
            pytest.approx(blocked_counts[rule] / match_counts[rule]),
        )
        for rule in minimal_rules
    }
    assert ("host:free", "path:win") in actual

    pages_df = create_df(
        spark, [(label, url) for url, _, label in sites[600:]], PAGE_SCHEMA
    )
    assert set(
        collect_multiset(
            classify_urls(pages_df, create_df(spark, [], LIST), rules_df),
            "page_id",
            "verdict",
        )
    ) == {(0, "allow"), (1, "block")}


def test_mined_rules_match_brute_force_with_many_frequent_tokens(spark):
    rng = random.Random(3)
    # Each of the eight shared words is more predictive than 'bets' or 'org', but only that pair identifies a blocked URL.
    sites = [("bets", "org", "abcdefgh", 1)] * 40 + [
        ("news", "org", "abcdefgh", 0)
    ] * 10
    sites += [("bets", "com", "abcdefgh", 0)] * 10 + [
        ("bets", "com", "", 0),
        ("news", "org", "", 0),
    ] * 100
    for _ in range(120):
        words = rng.sample("ijklmnopqrs", rng.choice([3, 8, 9]))
        sites.append(
            (
                "shop",
                "net",
                words,
                int(set("ijk") <= set(words)) ^ (rng.random() < 0.05),
            )
        )
    match_counts = Counter()
    blocked_counts = Counter()
    labelled_urls = []
    for url_id, (domain, tld, words, label) in enumerate(sites):
        labelled_urls.append((f"x://{domain}.{tld}/{'-'.join(words)}/{url_id}", label))
        tokens = sorted(
            [f"host:{domain}", f"host:{tld}", *(f"path:{word}" for word in words)]
        )
        subsets = [
            subset
            for size in range(1, len(tokens) + 1)
            for subset in combinations(tokens, size)
        ]
        match_counts.update(subsets)
        blocked_counts.update(subsets * label)
    rules = {
        rule
        for rule, count in blocked_counts.items()
        if count >= 20 and count / match_counts[rule] >= 0.95
    }
    minimal_rules = {
        rule
        for rule in rules
        if not rules.intersection(combinations(rule, len(rule) - 1))
    }

    rules_df = mine_rules(create_df(spark, labelled_urls, LABELLED), min_examples=20)
    actual = {
        tuple(row.tokens): (row.support, row.confidence) for row in rules_df.collect()
    }
    assert ("host:bets", "host:org") in actual
    assert actual == {
        rule: (
            blocked_counts[rule],
            pytest.approx(blocked_counts[rule] / match_counts[rule]),
        )
        for rule in minimal_rules
    }


def test_tokens_shared_with_allowed_urls_avoid_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    hosts = [
        ("bets.org", path, 1),
        ("bets.com", path, 0),
        ("news.org", path, 0),
        ("bets.com", "", 0),
        ("a.org", "", 0),
    ]
    labelled_urls = [
        (f"x://{host}/{words}/{url_id}", label)
        for host, words, label in hosts
        for url_id in range(5)
    ]
    assert [
        row.tokens
        for row in mine_rules(create_df(spark, labelled_urls, LABELLED)).collect()
    ] == [["host:bets", "host:org"]]


@pytest.mark.parametrize(
    ("n_words", "expected"), [(14, []), (26, []), (26, [["path:a", "path:b"]])]
)
def test_finds_true_rule_among_shared_words_and_none_for_random_labels(
    spark, n_words, expected
):
    rng, labelled_urls = random.Random(n_words), []
    for url_id in range(600):
        words = rng.sample(string.ascii_lowercase[:n_words], 5 * n_words // 8)
        label = {"a", "b"} <= set(words) if expected else rng.random() < 0.5
        labelled_urls.append((f"x://site.test/{'-'.join(words)}/{url_id}", int(label)))
    assert [
        row.tokens
        for row in mine_rules(create_df(spark, labelled_urls, LABELLED)).collect()
    ] == expected


def test_rule_includes_all_tokens_that_always_cooccur(spark):
    labelled_urls = [
        (f"x://{'x.bets' if url_id < 10 else 'news'}.test/{url_id}", int(url_id < 10))
        for url_id in range(99)
    ]
    assert mine_rules(create_df(spark, labelled_urls, LABELLED)).collect() == [
        (["host:bets", "host:x"], "host:bets", 10, 1.0)
    ]


def test_equal_length_list_rules_break_ties_by_longer_host_then_block(spark):
    list_rules = [
        ("block", "test", "/abc"),
        ("allow", "a.test", "/a"),
        ("allow", "b.test", "/"),
        ("block", "b.test", "/"),
    ]
    pages_df = create_df(
        spark, [(1, "x://a.test/abc"), (2, "x://b.test/")], PAGE_SCHEMA
    )
    classified_df = classify_urls(
        pages_df, create_df(spark, list_rules, LIST), create_df(spark, [], RULE_SCHEMA)
    )
    assert collect_multiset(classified_df, "rule", "verdict") == Counter(
        [("a.test/a", "allow"), ("b.test/", "block")]
    )


def test_longest_matching_list_rule_takes_precedence_over_mined_rules(spark):
    long_path = "/en/" + "x/" * 100_000 + "bets"
    expected = [
        (
            "http://WWW.Example.com/en/bets",
            "www.example.com",
            "/en/bets",
            "www.example.com/en/",
            "allow",
        ),
        *[
            (
                "http://a.b.c.example.com/en/?q#f",
                "a.b.c.example.com",
                "/en/",
                "example.com/en/",
                "block",
            )
        ]
        * 2,
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/", "block"),
        ("http://É.Test/Bets#/x", "É.test", "/Bets", None, "block"),
        (f"http://a.test{long_path}", "a.test", long_path, None, "block"),
        ("example.com/en/bets", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, row[0]) for row in expected], PAGE_SCHEMA),
        "host",
        "_url",
        "key",
    )
    rules_df = create_df(spark, [(["path:bets"], "path:bets", 5, 1.0)], RULE_SCHEMA)
    classified_df = classify_urls(pages_df, create_df(spark, URL_LIST, LIST), rules_df)
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(expected)
    assert_input_columns_preserved(classified_df, "_url", "key")


def test_seed_words_label_urls_not_matched_by_list(spark):
    expected = [
        ("x://bets.com/", 0),
        ("x://a.net/es/", 1),
        ("x://free-bets.test/", 1),
        ("x://a.test/bets", 0),
    ]
    pages_df = create_df(
        spark, [(1, url) for url, _ in [*expected, *expected, (None, 0)]], PAGE_SCHEMA
    )
    assert collect_multiset(
        build_seed_labels(pages_df, create_df(spark, URL_LIST, LIST), ["bets"])
    ) == Counter(expected)


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    labelled_urls = [
        *((f"x://bad.test/{path}/{url_id}", 1) for url_id in range(2500)),
        ("x://good.test/", 0),
        (None, 1),
    ]
    assert {
        row.support
        for row in mine_rules(create_df(spark, labelled_urls, LABELLED)).collect()
    } == {2500}


def test_empty_input_returns_no_rows(spark):
    rules_df = mine_rules(create_df(spark, [], LABELLED))
    assert (
        rules_df.collect()
        == classify_urls(
            create_df(spark, [], PAGE_SCHEMA),
            create_df(spark, URL_LIST, LIST),
            rules_df,
        ).collect()
        == []
    )


def test_host_evidence_weights_hosts_equally_regardless_of_url_count(spark):
    rows = [(f"https://large.test/win/{url_id}", 1) for url_id in range(500)]
    rows += [
        ("https://clean.test/win", 0),
        *[("https://mixed.test/win/1", 1)] * 3,
        ("https://MIXED.test/win/2", 0),
    ]
    rows += [(None, 1), ("https://unjudged.test/win", None)]
    rules_df = create_df(
        spark,
        [([token], token, 500, 1.0) for token in ("path:win", "path:unseen")],
        RULE_SCHEMA,
    )
    evidence = collect_multiset(
        add_host_evidence(rules_df, create_df(spark, rows, LABELLED)),
        "key",
        "n_hosts",
        "host_confidence",
    )
    assert evidence == Counter([("path:win", 3, 0.5), ("path:unseen", 0, None)])


def test_rules_supported_by_single_large_host_are_not_confirmed(spark):
    rows = [
        (f"https://{domain}{n}.test/", int(domain == "bets"))
        for domain in ("bets", "news", "shop")
        for n in range(200)
    ]
    rows += [
        (f"https://{domain}.test/{url_id}", 1)
        for domain in "wxyz"
        for url_id in range(50)
    ]
    labelled_df = create_df(spark, rows, LABELLED)
    assert {row.key for row in mine_rules(labelled_df).collect()} == {
        f"host:{domain}" for domain in ("bets", *"wxyz")
    }
    (rule,) = mine_confirmed_rules(labelled_df).collect()
    assert (rule.tokens, rule.support + rule.n_hosts, rule.host_confidence) == (
        ["host:bets"],
        200,
        1.0,
    )

"""Tests for URL filtering. All URLs and labels are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

from larder.llm.url_filter import (
    MAX_INLINE_TOKENS,
    SITE_RULES,
    MiningConfig,
    filter_urls,
    mine_url_rules,
    url_verdicts,
)
from larder.settings import session_settings
from tests.llm.support import assert_no_python_udfs, data_dir, random_words, table
from tests.support import assert_same_rows, collect_sorted_tuples


def tokenize_url(url):
    return frozenset(re.findall("[a-z]+", url.partition("://")[2]))


def compute_expected_rules(examples, config):
    counts = Counter(
        (itemset, label)
        for url, verdict in examples
        for n in range(1, len(tokenize_url(url)) + 1)
        for itemset in combinations(sorted(tokenize_url(url)), n)
        for label in (verdict, None)
    )
    confidence_by_rule = {
        (tokens, verdict): n / counts[tokens, None]
        for (tokens, verdict), n in counts.items()
        if verdict
        and n >= config.min_examples
        and n / counts[tokens, None] >= config.min_confidence
    }
    return [
        (list(tokens), verdict, counts[tokens, verdict] / len(examples), confidence)
        for (tokens, verdict), confidence in confidence_by_rule.items()
        if all(
            confidence_by_rule.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    ]


def make_examples_with_blocked_pair(n):
    """Generate ``n`` labelled URLs, blocking only those with both ``free`` and ``spins``."""
    rng = random.Random(1)
    words = ["free", "spins", "maps", "wheel", "news"]
    urls = [
        f"https://{rng.choice(words)}.test/{'-'.join(rng.sample(words, 2))}"
        for _ in range(n)
    ]
    return [
        (url, "block" if {"free", "spins"} <= tokenize_url(url) else "allow")
        for url in urls
    ]


def test_mined_rules_and_verdicts_match_brute_force(spark, as_if_large):
    examples = make_examples_with_blocked_pair(300)
    config = MiningConfig()
    labelled_rows = [*examples, (None, "block"), ("https://free.test/", None)]
    rules_df = mine_url_rules(
        spark.createDataFrame(labelled_rows, "url string, verdict string"), config
    )
    expected_rules = compute_expected_rules(examples, config)
    assert_same_rows(collect_sorted_tuples(rules_df), expected_rules)
    assert [tokens for tokens, verdict, *_ in expected_rules if verdict == "block"] == [
        ["free", "spins"]
    ]

    expected_rules.sort(
        key=lambda rule: (-rule[3], -rule[2], rule[1] != "block", " ".join(rule[0]))
    )
    expected_verdicts = []
    for url, _ in examples:
        matches = [
            (" ".join(tokens), verdict)
            for tokens, verdict, *_ in expected_rules
            if tokenize_url(url) >= {*tokens}
        ]
        expected_verdicts.append((url, *(matches or [(None, "allow")])[0]))
    for inline_limit in (MAX_INLINE_TOKENS.default, 1):
        with session_settings(spark, {MAX_INLINE_TOKENS.key: inline_limit}):
            verdicts_df = filter_urls(
                table(spark, "pages", [(1, url) for url, _ in examples]), rules_df
            )
        assert_same_rows(
            collect_sorted_tuples(verdicts_df, "url", "mined_rule", "verdict"),
            expected_verdicts,
        )
        assert_no_python_udfs(verdicts_df)


def test_mines_jointly_predictive_tokens_from_long_urls(spark):
    slugs = {"free-spins": "block", "free-maps": "allow", "bike-spins": "allow"}
    url_template = "https://www.example.org/en/{}/17?utm_source=feed&ref=x"
    examples = [
        (url_template.format(slug), verdict) for slug, verdict in slugs.items()
    ] * 20
    examples += [(url_template.format("bike-maps"), "allow")] * 50
    rules_df = mine_url_rules(
        spark.createDataFrame(examples, "url string, verdict string")
    )
    expected_rules = compute_expected_rules(examples, MiningConfig())
    assert (["free", "spins"], "block", 20 / 110, 1.0) in expected_rules
    assert_same_rows(collect_sorted_tuples(rules_df), expected_rules)


def test_mines_rule_with_many_tokens(spark):
    words = list("abcdefghi")
    examples = [("x://" + "/".join(words), "block")] * 8
    examples += [
        ("x://" + "/".join(subset), "allow") for subset in combinations(words, 8)
    ] * 3
    rules_df = mine_url_rules(
        spark.createDataFrame(examples, "url string, verdict string")
    )
    assert (
        collect_sorted_tuples(rules_df)
        == compute_expected_rules(examples, MiningConfig())
        == [(words, "block", 8 / 35, 1.0)]
    )


def test_mines_pair_rules_when_long_url_tokens_are_allowed_individually(spark):
    words = sorted(random_words(random.Random(3), 60))
    examples = [("x://" + "/".join(words), "block")] * 10
    examples += [(f"x://{word}", "allow") for word in words] * 4
    rules_df = mine_url_rules(
        spark.createDataFrame(examples, "url string, verdict string")
    )
    expected_rules = [
        (list(pair), "block", 10 / 250, 1.0) for pair in combinations(words, 2)
    ]
    assert_same_rows(collect_sorted_tuples(rules_df), expected_rules)


def test_site_rules_take_precedence_over_mined_rules(spark, tmp_path):
    long_path = "/en/" + "x/" * 50_000
    cases = {
        "https://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/free-spins": (
            "myexample.com",
            "/en/free-spins",
            "com/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://\xc9.test/Spins?FREE": ("\xc9.test", "/Spins", None, "block"),
        f"://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    examples = list(enumerate(make_examples_with_blocked_pair(200)))
    input_dir = data_dir(
        tmp_path,
        pages=[(n, f"{url}/{n}") for n, (url, _) in examples]
        + [(None, url) for url in cases] * 2,
        labels=[(n, 1, int(verdict == "block")) for n, (_, verdict) in examples]
        + [(None, 0), (1, None)],
    )
    verdicts_df = url_verdicts(spark, input_dir).filter("page_id IS NULL")
    assert_same_rows(
        collect_sorted_tuples(verdicts_df, "host", "path", "rule", "verdict"),
        [*cases.values()] * 2,
    )


def test_blocks_frequent_long_url_when_examples_are_sampled(spark):
    long_url = "https://a.test/" + "/".join(random_words(random.Random(2), 60))
    examples = make_examples_with_blocked_pair(200) + [(long_url, "block")] * 100
    examples = spark.createDataFrame(examples, "url string, verdict string")
    rules_df = mine_url_rules(examples, MiningConfig(max_examples=150))
    assert (
        filter_urls(table(spark, "pages", [(1, long_url)]), rules_df).first().verdict
        == "block"
    )


def test_empty_inputs(spark, tmp_path):
    assert url_verdicts(spark, data_dir(tmp_path, pages=[], labels=[])).collect() == []
    empty_rules_df = mine_url_rules(
        spark.createDataFrame([], "url string, verdict string")
    )
    verdicts_df = filter_urls(
        table(spark, "pages", [(1, "http://a.net/es/")]), empty_rules_df, SITE_RULES
    )
    assert collect_sorted_tuples(verdicts_df, "rule", "verdict", "mined_rule") == [
        ("net/es/", "block", None)
    ]

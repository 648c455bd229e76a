"""Tests for URL filtering and block rule mining. All URLs are synthetic."""

import random
from itertools import combinations

import pytest

from rxcadence.llm.recipe import URL_RULES
from rxcadence.llm.url_filter import (
    MiningSettings,
    UrlRule,
    filter_urls,
    mine_block_rules,
)
from rxcadence.sources.tables import create_small_df
from tests.llm.corpora import uses_python, with_conflicting_columns

EXAMPLE_SCHEMA = "url string, unwanted boolean"


def make_pages_df(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://a.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net#/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "://É.example.com/de/\n://#y": (
            "É.example.com",
            "/de/\n://",
            "example.com/de/",
            "block",
        ),
        "x://a.org/fr/"
        + "y" * 50_000: ("a.org", "/fr/" + "y" * 50_000, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = sorted(filter_urls(make_pages_df(spark, cases), URL_RULES).collect())
    assert [row[1:5] for row in actual] == list(cases.values())


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark, at_any_size):
    rng = random.Random(16)
    vocabulary = ["free", "pills", "casino", "news", "shop", "docs"]

    def is_unwanted(words: set[str]) -> bool:
        return "casino" in words or {"free", "pills"} <= words

    def make_url(words: set[str]) -> str:
        return f"http://{rng.randrange(99)}/{'-'.join(words).upper()}/{rng.random()}"

    baskets = [set(rng.sample(vocabulary, rng.randint(0, 4))) for _ in range(600)]
    labels = [is_unwanted(basket) != (rng.random() < 0.05) for basket in baskets[:500]]
    examples_df = create_small_df(
        spark, zip(map(make_url, baskets), labels), EXAMPLE_SCHEMA
    )
    conflicting_df = with_conflicting_columns(examples_df, "basket", "token")
    rules_df = mine_block_rules(conflicting_df, MiningSettings(min_count=10))

    expected = {}
    for words in (
        set(itemset)
        for size in range(1, 5)
        for itemset in combinations(vocabulary, size)
    ):
        matched_labels = [
            label for basket, label in zip(baskets, labels) if words <= basket
        ]
        tokens = frozenset(f"path:{word}" for word in words)
        if sum(matched_labels) >= max(10, 0.8 * len(matched_labels)) and not any(
            rule < tokens for rule in expected
        ):
            expected[tokens] = (
                sum(matched_labels),
                pytest.approx(sum(matched_labels) / len(matched_labels)),
            )
    assert {frozenset(row.tokens): row[1:] for row in rules_df.collect()} == expected

    result_df = filter_urls(
        make_pages_df(spark, map(make_url, baskets[500:])), [], rules_df
    )
    is_blocked = [row.verdict == "block" for row in sorted(result_df.collect())]
    assert is_blocked == list(map(is_unwanted, baskets[500:]))
    assert not uses_python(result_df)


def test_explicit_rules_take_precedence_and_null_or_duplicate_rows_are_preserved(spark):
    mined_rules = [
        (["host:bad"], 0.9),
        (["path:x", "host:bad"], 0.9),
        (["path:y"], 1.0),
    ]
    mined_rules = create_small_df(
        spark, mined_rules, "tokens array<string>, confidence double"
    )
    rows = [
        (1, "a://bad.org/fr/"),
        *[(2, "a://bad/x")] * 2,
        (None, "a://bad/y"),
        (3, None),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string"), "host", "page"
    )
    result_df = filter_urls(pages_df, URL_RULES, mined_rules).select(
        "page_id", "verdict", "mined_rule"
    )
    assert result_df.orderBy("page_id").collect() == [
        (None, "block", "path:y"),
        (1, "allow", "host:bad"),
        *[(2, "block", "host:bad")] * 2,
        (3, "allow", None),
    ]


def test_mining_does_not_enumerate_all_token_subsets_of_frequent_long_url(spark):
    long_url = "http://spam/" + "/".join(
        f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"
    )
    rows = [(long_url, True)] * 30 + [(long_url.replace("spam", "fine"), False)] * 30
    rules_df = mine_block_rules(create_small_df(spark, rows, EXAMPLE_SCHEMA))
    assert rules_df.collect() == [(["host:spam"], 30, 1)]


def test_finds_rule_among_many_tokens_with_higher_individual_confidence(spark):
    rng = random.Random(3)
    fillers = [f"{a}{b}" for a in "abcd" for b in "abcd"]

    def make_url(n_fillers: int, *words: str) -> str:
        return "http://1/" + "/".join([*rng.sample(fillers, n_fillers), *words])

    rule_words = ("buy", "cheap", "pills")
    rows = [(make_url(13, *rule_words), True) for _ in range(25)]
    rows += [
        (make_url(16), False),
        *((make_url(0, *pair), False) for pair in combinations(rule_words, 2)),
    ] * 40
    rules_df = mine_block_rules(
        create_small_df(spark, rows, EXAMPLE_SCHEMA), MiningSettings(min_count=25)
    )
    actual = [(sorted(row.tokens), *row[1:]) for row in rules_df.collect()]
    assert actual == [([f"path:{word}" for word in rule_words], 25, 1)]


def test_very_long_urls_count_towards_support(spark):
    rng = random.Random(4)
    fillers = ["".join(letters) for letters in combinations("abcdefghijklmnopqrst", 3)]

    def make_url(*words: str) -> str:
        return "http://1/" + "/".join(words)

    rows = [
        (make_url(*fillers, "free", "pills"), True),
        (make_url("free", "pills"), True),
    ] * 2
    rows += [(make_url(word), True) for word in fillers] * 2
    rows += [(make_url(*rng.sample(fillers, 600)), False) for _ in range(40)]
    rows += [(make_url("free"), False), (make_url("pills"), False)] * 5
    rules_df = mine_block_rules(
        create_small_df(spark, rows, EXAMPLE_SCHEMA), MiningSettings(min_count=4)
    )
    assert rules_df.collect() == [(["path:free", "path:pills"], 4, 1)]


@pytest.mark.parametrize("rows", [[], [(None, True), ("a://b", None), ("", True)] * 30])
def test_mines_no_rules_without_valid_examples(spark, rows):
    rules_df = mine_block_rules(create_small_df(spark, rows, EXAMPLE_SCHEMA))
    assert rules_df.isEmpty()
    assert filter_urls(make_pages_df(spark, []), URL_RULES, rules_df).isEmpty()


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(make_pages_df(spark, []), [UrlRule("maybe", "net")])

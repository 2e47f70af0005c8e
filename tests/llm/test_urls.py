import random
from collections import Counter
from itertools import combinations, product

import pytest

from termwise.llm import queries, urls
from tests.llm.support import with_conflicting_columns
from tests.support import (
    create_df,
    get_physical_plan,
    get_sample_folder,
    collect_tuples,
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", rows)
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "url string, verdict string", rows)
    )


def test_listed_rules_use_longest_match(spark):
    # All URLs in this file are synthetic test data.
    expected = {
        "https://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", "block"),
        "http://É.com?q=/": ("É.com", "", None, None),
        "http://a.com:80/": ("a.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_listed_rules(
        pages(spark, enumerate(expected)), queries.LISTED_URL_RULES
    )
    assert {row[1]: row[2:] for row in collect_tuples(result_df)} == expected


def test_mined_rules_and_verdicts_match_brute_force(spark):
    rng = random.Random(0)
    words = ["win", "free", "pills", "news", "shop", "blog", "cash", "docs", "wiki"]
    paths = sorted({tuple(rng.sample(words, 4)) for _ in range(1500)})
    is_blocked = {
        path: {"win", "cash"} <= set(path) or "pills" in path and rng.random() < 0.9
        for path in paths
    }
    url_by_path = {path: "http://site.test/" + "/".join(path) for path in paths}
    total_counts, block_counts = Counter(), Counter()
    for path in paths:
        subsets = [
            frozenset(subset)
            for size in range(1, 5)
            for subset in combinations(path, size)
        ]
        total_counts.update(subsets)
        block_counts.update(subsets * is_blocked[path])
    strong_rules = {
        subset
        for subset in block_counts
        if block_counts[subset] >= 0.02 * len(paths)
        and block_counts[subset] / total_counts[subset] >= 0.92
    }
    expected_rules = {
        subset
        for subset in strong_rules
        if not any(other < subset for other in strong_rules)
    }

    rows = [
        (url_by_path[path], "block" if is_blocked[path] else "allow") for path in paths
    ]
    rows += [*rows[:9] * 99, (None, "block")]
    rules_df = urls.mine_rules(
        make_labelled_df(spark, rows), min_support=0.02, min_confidence=0.92
    )
    assert {
        frozenset(token.removeprefix("path:") for token in row.tokens)
        for row in rules_df.collect()
    } == expected_rules
    assert {"win", "cash"} in expected_rules

    classified_df = urls.classify_urls(
        pages(spark, enumerate(url_by_path.values())),
        {"site.test/win/": "allow"},
        rules_df,
    )
    expected_blocked = [
        path[0] != "win" and any(rule <= set(path) for rule in expected_rules)
        for path in paths
    ]
    assert [
        verdict == "block"
        for _, verdict in collect_tuples(classified_df, "page_id", "verdict")
    ] == expected_blocked


def mine_word_rules(spark, baskets, **thresholds):
    """Mine rules from (path words, is_blocked) pairs and map each rule's words to its (confidence, support)."""
    rows = [
        (f"://1/{i}/{'/'.join(words)}", "block" if is_blocked else "allow")
        for i, (words, is_blocked) in enumerate(baskets)
    ]
    rules = urls.mine_rules(make_labelled_df(spark, rows), **thresholds).collect()
    metrics_by_rule = {
        frozenset(token.removeprefix("path:") for token in row.tokens): row[1:3]
        for row in rules
    }
    assert len(metrics_by_rule) == len(rules) and all(
        row.anchor in row.tokens for row in rules
    )
    return metrics_by_rule


def test_low_confidence_tokens_combine_into_rules_after_long_common_prefix(spark):
    template = [f"t{i}" for i in range(40)]
    baskets = [([*template, "win", "cash"], True)] * 90 + [(template, False)] * 20
    baskets += [(words, False) for words in combinations(template, 39)] + [
        (["win"], False),
        (["cash"], False),
    ] * 210
    assert mine_word_rules(spark, baskets) == {
        frozenset(pair): (1, 90 / len(baskets))
        for pair in [("win", "cash"), *product(["win", "cash"], template)]
    }


def test_rules_match_brute_force_with_many_frequent_tokens(spark):
    rng = random.Random(1)
    baskets = []
    total_counts = Counter()
    block_counts = Counter()
    groups = [["a", "b", "c"], ["d", "e"], *"fghijklmn"]
    for _ in range(200):
        words = [word for group in groups if rng.random() < 0.8 for word in group]
        is_blocked = {"a", "d", "f", "g", "h"} <= set(words) or rng.random() < 0.1
        subsets = [
            frozenset(subset)
            for size in range(len(words))
            for subset in combinations(words, size + 1)
        ]
        baskets.append((words, is_blocked))
        total_counts.update(subsets)
        block_counts.update(subsets * is_blocked)
    expected = {}
    for subset in sorted(block_counts, key=len):
        if (
            block_counts[subset] >= 20
            and block_counts[subset] / total_counts[subset] >= 0.9
            and not any(rule < subset for rule in expected)
        ):
            expected[subset] = (
                block_counts[subset] / total_counts[subset],
                block_counts[subset] / 200,
            )
    assert max(map(len, expected)) > 4
    assert (
        mine_word_rules(spark, baskets, min_support=0.1, min_confidence=0.9) == expected
    )


def test_long_common_paths_do_not_cause_combinatorial_explosion(spark):
    long_url = "http://spam.test/" + "/".join(f"w{i}" for i in range(200))
    rows = [
        *((f"{long_url}/{i}", "block") for i in range(9)),
        ("http://a.test", "allow"),
    ]
    rules_df = urls.mine_rules(make_labelled_df(spark, rows))
    classified_df = urls.classify_urls(
        pages(spark, [(None, None), (1, long_url * 50), (1, long_url * 50), (2, "")]),
        {},
        rules_df,
    )
    assert collect_tuples(classified_df, "page_id", "verdict") == [
        (None, "allow"),
        (1, "block"),
        (1, "block"),
        (2, "allow"),
    ]


@pytest.mark.parametrize(
    "rows", [[], [("http://a.test/", "block")], [("http://a.test/", None)]]
)
def test_insufficient_training_data_yields_no_rules(spark, rows):
    rules_df = urls.mine_rules(make_labelled_df(spark, rows))
    assert (
        rules_df.isEmpty()
        and urls.classify_urls(
            pages(spark, []), queries.LISTED_URL_RULES, rules_df
        ).isEmpty()
    )


def test_query_classifies_every_page_without_python_udfs(spark):
    classified_df = queries.url_verdicts(spark, get_sample_folder("sf0.01"))
    rows = classified_df.collect()
    assert sorted(row.page_id for row in rows) == list(
        range(250)
    ) and "Python" not in get_physical_plan(classified_df)
    for row in rows:
        assert row.verdict == queries.LISTED_URL_RULES.get(
            row.rule, "block" if row.mined_rule else "allow"
        )

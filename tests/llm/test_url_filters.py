"""Tests for allow/block list matching and for rule mining against brute-force counts. All URLs are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from rosterdock.llm.plans import URL_LIST
from rosterdock.llm.url_filters import classify_urls, mine_rules
from tests.llm.corpus import (
    collect_sorted_by_id,
    table,
    with_duplicates_and_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string"
LABELLED_URL_SCHEMA = "url string, blocked boolean"
URL_LIST_SCHEMA = "host string, path string, verdict string"


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(table(spark, [], LABELLED_URL_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, no_rules):
    cases = [
        (
            "https://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/\nx",
            "awww.example.com",
            "/en/\nx",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "://net/fr/http://example.com/",
            "net",
            "/fr/http://example.com/",
            "net/fr/",
            "block",
        ),
        ("http://É.example.net/es", "É.example.net", "/es", None, "allow"),
        (
            f"x://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_duplicates_and_conflicting_columns(
        table(spark, [(n, case[0]) for n, case in enumerate(cases)], PAGE_SCHEMA),
        "rule",
        "row",
        "tokens",
    )
    classified_df = classify_urls(
        pages, table(spark, URL_LIST, URL_LIST_SCHEMA), no_rules
    )
    rows = collect_sorted_by_id(classified_df, "page_id")
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in rows[::2]
    ] == cases
    assert rows[::2] == rows[1::2] and {row["tokens"] for row in rows} == {"mine"}
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_handles_ties_null_fields_and_empty_input(spark, no_rules):
    entries = [
        ("A.test", None, "allow"),
        ("a.test", "", "block"),
        (None, "/", "allow"),
        ("a.test", "/", None),
    ]
    url_list = table(spark, entries, URL_LIST_SCHEMA)
    assert (
        classify_urls(
            table(spark, [(None, "http://a.test/")], PAGE_SCHEMA), url_list, no_rules
        )
        .first()
        .verdict
        == "block"
    )
    assert (
        classify_urls(
            table(spark, [], PAGE_SCHEMA), table(spark, [], URL_LIST_SCHEMA), no_rules
        ).collect()
        == []
    )


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(11)
    labelled_urls = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(2000):
        host = rng.choice(["shop", "news", "wiki"])
        first, second = rng.sample(["free", "spins", "maps", "tea", "win"], 2)
        host = "scam" if i % 40 == 0 else "rare" if i % 400 == 1 else host
        is_blocked = (
            host in ("scam", "rare")
            or {first, second} == {"free", "spins"}
            or (host, first) == ("shop", "win")
        )
        labelled_urls.append(
            (
                f"http://{host}.test/{first}-{second}/{i}",
                is_blocked != (rng.random() < 0.02),
            )
        )
        tokens = sorted(
            [f"host:{host}", "host:test", f"path:{first}", f"path:{second}"]
        )
        for itemset in (
            c for size in range(1, 5) for c in itertools.combinations(tokens, size)
        ):
            total_counts[itemset] += 1
            blocked_counts[itemset] += labelled_urls[-1][1]
    strong_rules = {
        rule
        for rule in total_counts
        if blocked_counts[rule] >= 20
        and blocked_counts[rule] >= 0.9 * total_counts[rule]
    }
    minimal_rules = {
        rule
        for rule in strong_rules
        if not any({*other} < {*rule} for other in strong_rules)
    }
    rules = mine_rules(
        table(
            spark,
            [*labelled_urls, *labelled_urls[:500], (None, True), ("x", None)],
            LABELLED_URL_SCHEMA,
        ),
        0.01,
    )
    assert minimal_rules == {("host:scam",), ("path:free", "path:spins")}
    actual = {
        tuple(row.tokens): (row.support, row.confidence) for row in rules.collect()
    }
    assert actual == {
        rule: (blocked_counts[rule] / 2000, blocked_counts[rule] / total_counts[rule])
        for rule in minimal_rules
    }

    urls = [
        "http://new.test/Spins/for/FREE",
        "http://new.test/free",
        "http://free.test/spins",
        "http://scam.ok.test/",
    ]
    url_list = table(spark, [("ok.test", "/", "allow")], URL_LIST_SCHEMA)
    classified_df = classify_urls(
        table(spark, list(enumerate(urls)), PAGE_SCHEMA), url_list, rules
    )
    assert [
        (row["verdict"], row["mined_rule"])
        for row in collect_sorted_by_id(classified_df, "page_id")
    ] == [
        ("block", "path:free path:spins"),
        ("allow", None),
        ("allow", None),
        ("allow", "host:scam"),
    ]


def test_mining_similar_long_urls_avoids_combinatorial_explosion(spark):
    path = "/".join(map("".join, itertools.product("abcdefgh", repeat=2)))
    rules = mine_rules(
        table(
            spark,
            [(f"http://long.test/{path}/{n}", True) for n in range(30)],
            LABELLED_URL_SCHEMA,
        )
    )
    assert {len(row.tokens) for row in rules.collect()} == {1}
    assert rules.count() == 66


def make_labelled_urls(spark, transactions):
    return table(
        spark,
        [
            (f"x:///{'/'.join(words)}/{n}", is_blocked)
            for n, (words, is_blocked) in enumerate(transactions)
        ],
        LABELLED_URL_SCHEMA,
    )


def test_mines_token_pair_after_long_common_prefix(spark):
    prefix = list("abcdefghijkl")
    transactions = [([*prefix, "free", "spins"], True)] * 20
    transactions += [([*prefix, "free"], False), ([*prefix, "spins"], False)] * 10
    transactions += [(["free"], False), (["spins"], False)] * 60
    rules = mine_rules(make_labelled_urls(spark, transactions))
    assert [(row.tokens, row.confidence) for row in rules.collect()] == [
        (["path:free", "path:spins"], 1.0)
    ]
    rows = classify_urls(
        make_labelled_urls(spark, transactions),
        table(spark, [], URL_LIST_SCHEMA),
        rules,
    ).collect()
    assert {(row.blocked, row.verdict) for row in rows} == {
        (True, "block"),
        (False, "allow"),
    }


@pytest.mark.parametrize(
    "sizes", [(11, 12), (2, 3, 4, 5, 11, 12)], ids=["all long", "long and short"]
)
def test_mined_rules_match_brute_force_for_long_urls(spark, sizes):
    rng, transactions, total_counts, blocked_counts = (
        random.Random(5),
        [],
        Counter(),
        Counter(),
    )
    for _ in range(150):
        words = set(rng.sample("abcdefghijklmno", rng.choice(sizes)))
        is_blocked = (
            {*"abcd"} <= words
            or ("e" in words and len(words) < 6)
            or rng.random() < 0.1
        )
        transactions.append(
            (sorted(words | {word * 2 for word in words & {*"ab"}}), is_blocked)
        )
    if min(sizes) < 6:
        transactions += [("xy", True), ("x", False), ("y", False)] * 6
        # Both "p" and "pqr" meet the confidence threshold, although no intermediate pair does.
        transactions += (
            [("p", True)] * 40
            + [("pqr", True)] * 5
            + [(pair, False) for pair in ("pq", "pr", "qr")]
        )
    for words, is_blocked in transactions:
        itemsets = [
            c
            for size in range(len(words))
            for c in itertools.combinations(words, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    minimal_rules = []
    for rule in sorted(blocked_counts, key=len):
        if (
            blocked_counts[rule] >= 5
            and blocked_counts[rule] / total_counts[rule] >= 0.9
            and not any({*r} < {*rule} for r in minimal_rules)
        ):
            minimal_rules.append(rule)
    rules = mine_rules(make_labelled_urls(spark, transactions)).collect()
    assert max(map(len, minimal_rules)) >= 4
    assert sorted((row.tokens, row.support, row.confidence) for row in rules) == sorted(
        (
            [f"path:{word}" for word in rule],
            blocked_counts[rule] / len(transactions),
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    )

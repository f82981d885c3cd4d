"""Tests for source mixing, checking targets against hand-computed values and thresholds against a full sort."""

import random
from collections import Counter

import pytest

from rosterdock.llm import mixing, plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    long_text,
    table,
    with_duplicates_and_conflicting_columns,
    split_words,
)

WEIGHT_SCHEMA = "source string, weight double"


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    sizes = table(
        spark,
        [("a", 10), ("b", 100), ("c", 500), (None, 390), ("e", 0)],
        "source string, size bigint",
    )
    weights = table(
        spark,
        [("a", 5.0), ("b", 2.0), ("c", 1.0), ("c", 0.5), (None, 1.0), ("e", 3.0)],
        WEIGHT_SCHEMA,
    )
    rows = mixing.compute_source_targets(sizes, weights, [1.5, 3], 2).collect()
    targets = {(row.budget, row.source): row.target for row in rows}
    assert [targets[1.5, source] for source in ("a", "b", "c", None, "e")] == [
        20,
        200,
        640,
        640,
        0,
    ]
    assert [targets[3, source] for source in ("a", "b", "c", None, "e")] == [
        20,
        200,
        1000,
        780,
        0,
    ]


def test_source_with_zero_or_missing_weight_has_zero_target(spark):
    sizes = table(
        spark, [("a", 100), ("b", 100), ("c", 100)], "source string, size bigint"
    )
    targets = mixing.compute_source_targets(
        sizes,
        table(spark, [("a", 1.0), ("b", 0.0), ("x", 9.0)], WEIGHT_SCHEMA),
        [0.5],
        2,
    )
    assert [row["target"] for row in collect_sorted_by_id(targets, "source")] == [
        150,
        0,
        0,
    ]


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_thresholds_match_full_sort_and_samples_are_nested(spark, bucket_bits):
    rng, budgets = random.Random(4), [0.2, 0.6, 1.5]
    rows = [
        (doc_id, "w " * rng.randrange(60), rng.choice(["hot", "hot", "b", None]))
        for doc_id in range(1500)
    ]
    sizes = mixing.measure_documents(table(spark, rows))
    weights = table(spark, [("hot", 3.0), ("b", 2.0), (None, 1.0)], WEIGHT_SCHEMA)
    thresholds = mixing.find_thresholds(
        sizes, mixing.compute_source_targets(sizes, weights, budgets, 2), bucket_bits
    )
    draws, previous_copies = {row.doc_id: row.draw for row in sizes.collect()}, [
        0
    ] * len(rows)
    for budget in budgets:
        report = collect_sorted_by_id(
            mixing.build_mix_report(sizes, thresholds, budget)
        )
        for source in ("hot", "b", None):
            source_rows = sorted(
                (row for row in report if row["source"] == source),
                key=lambda row: draws[row["doc_id"]],
            )
            remaining, sampled_words = source_rows[0]["target"], Counter()
            for row in source_rows * 2:
                if 2 * remaining < row["size"]:
                    break
                remaining -= row["size"]
                sampled_words[row["doc_id"]] += row["size"]
            assert [row["taken"] for row in source_rows] == [
                sampled_words[row["doc_id"]] for row in source_rows
            ]
        assert all(
            previous <= row["copies"] <= 2
            for previous, row in zip(previous_copies, report, strict=True)
        )
        previous_copies = [row["copies"] for row in report]


def test_default_weights_follow_source_name_order_with_nulls_last(spark):
    rows = [
        (n, "w " * 10, source)
        for n, source in enumerate(["Z"] * 50 + ["a"] * 20 + ["é"] * 10 + [None] * 50)
    ]
    thresholds = collect_sorted_by_id(
        plans.compute_mix_thresholds(mixing.measure_documents(table(spark, rows))),
        "source",
    )
    assert [row["target"] for row in thresholds] == [750, 300, 150, 750]


def test_sample_matches_report_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, long_text()]
    rows = [(i or None, text, [None, "a", "b"][i % 3]) for i, text in enumerate(texts)]
    docs = with_duplicates_and_conflicting_columns(
        table(spark, rows), "draw", "size", "copies", "row", "threshold", "col"
    )
    sizes = mixing.measure_documents(docs)
    thresholds = plans.compute_mix_thresholds(sizes)
    report = mixing.build_mix_report(sizes, thresholds, 1.5).collect()
    sampled_df = mixing.sample_mix(docs, thresholds, 1.5)
    assert sorted(row.size for row in report) == sorted(
        len(split_words(text)) for text in texts * 2
    )
    assert sampled_df.dtypes == docs.dtypes
    expected = Counter(
        (row.doc_id, "mine") for row in report for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.copies) for row in sampled_df.collect()) == expected


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mixing.sample_mix(
            docs, plans.compute_mix_thresholds(mixing.measure_documents(docs)), 1.5
        ).collect()
        == []
    )

"""Tests for quality scoring: text statistics, monotonic tree constraints and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from rosterdock.llm.boosting import BoostingParams, fit_forest, sigmoid
from rosterdock.llm.quality import (
    fit_quality_model,
    score_quality,
    with_text_statistics,
)
from rosterdock.llm.samples import sample_labelled_docs
from rosterdock.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    long_text,
    generate_prose,
    table,
    with_duplicates_and_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_quality_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text(),
        "a b",
        "c a b c",
        *["".join(rng.choices("ab# \n", k=k)) for k in range(200)],
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(with_text_statistics(documents(spark, texts))),
        strict=True,
    ):
        assert reference_text_statistics(text).items() <= row.items()


def test_base_rule_boundaries(spark, untrained):
    words = [f"w{i}" for i in range(100)]
    texts = [
        words[:49],
        words[:50],
        words[:25] * 2 + words[50:],
        words[:25] * 2 + words[51:],
    ]
    rows = collect_sorted_by_id(
        score_quality(documents(spark, [None, *map(" ".join, texts)]), untrained)
    )
    assert [row["base_failed"] for row in rows] == [True, True, False, False, True]
    assert [row["kept"] for row in rows] == [False, False, True, True, False]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    margins = (
        3 * np.sin(9 * features[:, 0]) * features[:, 1]
        + 2 * features[:, 0]
        + 3 * np.cos(7 * features[:, 2])
    )
    forest = fit_forest(
        features,
        rng.random(3000) < sigmoid(margins),
        [1, -1, 0],
        BoostingParams(depth=5),
    )
    deltas = []
    for feature in range(3):
        grid = np.repeat(rng.random((50, 1, 3)), 60, axis=1)
        grid[:, :, feature] = np.linspace(-0.1, 1.1, 60)
        deltas.append(np.diff(forest.probability(grid.reshape(-1, 3)).reshape(50, 60)))
    assert deltas[0].min() >= 0 < deltas[0].max()
    assert deltas[1].max() <= 0
    assert deltas[2].min() < 0 < deltas[2].max()


def test_forest_scores_match_per_tree_traversal():
    features = np.random.default_rng(1).random((400, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features, labels, [0, 0])

    def traverse_tree(node, row):
        while forest.child[node] != node:
            node = forest.child[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    expected_margins = np.array(
        [
            forest.prior + sum(traverse_tree(root, row) for root in forest.roots)
            for row in features
        ]
    )
    assert np.allclose(forest.probability(features), sigmoid(expected_margins))
    assert ((expected_margins > 0) == labels).mean() > 0.97


def test_held_out_accuracy(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    labels = read_table(spark, medium_dir, "labels")
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    )
    rows = (
        scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row.quality == 0 for row in rows) >= 5
    assert sum(row.kept == (row.quality == 1) for row in rows) >= 0.98 * len(rows)


def test_sample_is_bounded_and_skips_invalid_or_conflicting_labels(spark):
    docs = table(
        spark,
        [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, "a"), (5, None)],
        "doc_id bigint, text string",
    )
    labels = table(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 7), (4, 1), (5, 0), (None, 1)],
        LABEL_SCHEMA,
    )
    assert sorted(
        map(tuple, sample_labelled_docs(docs, labels, "quality").collect())
    ) == [("", 0), ("a", 1)]
    assert sample_labelled_docs(docs, labels, "quality", max_examples=1).count() == 1


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, untrained):
    docs = with_duplicates_and_conflicting_columns(
        documents(spark, [generate_prose(random.Random(2), 80)]),
        "kept",
        "N_WORDS",
        "label",
    )
    rows = collect_sorted_by_id(score_quality(docs, untrained))
    assert [(row["kept"], row["n_words"], row["label"]) for row in rows] == [
        (True, 80, "mine")
    ] * 2
    assert score_quality(documents(spark, []), untrained).collect() == []


def test_unknown_constraint_raises(spark):
    with pytest.raises(ValueError, match="colour"):
        fit_quality_model(
            documents(spark, []), table(spark, [], LABEL_SCHEMA), {"colour": 1}
        )

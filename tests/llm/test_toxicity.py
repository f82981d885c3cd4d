"""Tests for toxicity scoring: the factorization machine equation, feature interactions and held-out accuracy."""

import itertools
import random

import numpy as np
import pytest

from rosterdock.llm import plans
from rosterdock.llm.boosting import sigmoid
from rosterdock.llm.factorization import (
    TrainingParams,
    FactorizationMachine,
    SparseRows,
)
from rosterdock.llm.toxicity import fit_toxicity_model, score_toxicity
from rosterdock.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    long_text,
    generate_prose,
    table,
    with_duplicates_and_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    rows = SparseRows(
        np.array([0, 2, 5, 1, 0, 1, 3, 4]), rng.random(8), np.array([0, 3, 3, 4, 8])
    )
    expected_margins = [
        model.bias
        + row @ model.weights
        + sum(
            model.factors[i] @ model.factors[j] * row[i] * row[j]
            for i, j in itertools.combinations(range(6), 2)
        )
        for row in rows.dense(np.arange(4), 6)
    ]
    assert np.allclose(
        model.probability(rows), sigmoid(np.array(expected_margins)), atol=1e-6
    )


def test_learns_interactions_that_linear_model_cannot(spark):
    # Synthetic XOR data: each adjective is toxic for one fictional group and harmless for the other.
    rng = random.Random(3)
    cases = [
        ("rusty Zorgs", 1),
        ("rusty Blims", 0),
        ("soggy Zorgs", 0),
        ("soggy Blims", 1),
    ] * 200
    docs = documents(
        spark,
        [
            f"{generate_prose(rng, 10)} {phrase}! {generate_prose(rng, 10)}"
            for phrase, _ in cases
        ],
    )
    labels = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(cases[:600])],
        LABEL_SCHEMA,
    )

    def evaluate_accuracy(params):
        rows = collect_sorted_by_id(
            score_toxicity(docs, fit_toxicity_model(docs, labels, settings=params))
        )
        return np.mean(
            [
                row["predicted"] == label
                for row, (_, label) in zip(rows[600:], cases[600:], strict=True)
            ]
        )

    assert evaluate_accuracy(TrainingParams()) >= 0.95
    assert evaluate_accuracy(TrainingParams(factors=0)) <= 0.8


def test_learns_interactions_between_terms_without_dedicated_features(spark):
    # Synthetic test data: the 2,100 filler terms appear in every text, so they use up all the dedicated features.
    filler = " ".join(f"w{i}" for i in range(700))
    cases = [
        ("rusty Zorgs", 1),
        ("rusty Blims", 0),
        ("soggy Zorgs", 0),
        ("soggy Blims", 1),
    ] * 200
    docs = documents(
        spark,
        [
            f"{filler} {f'{phrase} ' * 30}{doc_id}"
            for doc_id, (phrase, _) in enumerate(cases)
        ],
    )
    labels = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(cases[:600])],
        LABEL_SCHEMA,
    )
    rows = collect_sorted_by_id(score_toxicity(docs, fit_toxicity_model(docs, labels)))
    assert [row["predicted"] for row in rows[600:]] == [
        label for _, label in cases[600:]
    ]


def test_held_out_recall_and_false_positive_rate(spark, medium_dir):
    rows = (
        plans.toxicity_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.03


def test_detects_toxicity_at_end_of_long_text(spark, medium_dir):
    labelled_df = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    clean_text = " ".join(
        row.text
        for row in labelled_df.filter("toxic = 0 AND lang = 'en'")
        .orderBy("doc_id")
        .take(30)
    )
    # The appended insults are synthetic test data.
    docs = documents(
        spark,
        [
            clean_text,
            f"{clean_text} You stupid, pathetic, worthless idiot, you clown, you moron.",
        ],
    )
    assert [
        row["predicted"]
        for row in collect_sorted_by_id(
            score_toxicity(docs, plans.train_toxicity_model(spark, medium_dir))
        )
    ] == [0, 1]


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, small_dir, tmp_path
):
    read_table(spark, small_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    baseline = plans.train_toxicity_model(spark, small_dir)
    retrained = plans.train_toxicity_model(spark, str(tmp_path))
    assert np.array_equal(baseline.terms, retrained.terms)
    assert np.array_equal(baseline.machine.weights, retrained.machine.weights)


@pytest.mark.parametrize(
    "labels",
    [[], [(doc_id, 0) for doc_id in range(12)]],
    ids=["no labels", "none toxic"],
)
def test_edge_case_rows_are_scored_and_not_flagged(spark, labels):
    docs = with_duplicates_and_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text()]),
        "score",
        "label",
        "terms",
        "toxic",
    )
    model = fit_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))
    rows = collect_sorted_by_id(score_toxicity(docs, model))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 2 and rows[::2] == rows[1::2]
    assert all(
        0 <= row["score"] < 0.5 and row["predicted"] == 0 and row["toxic"] == "mine"
        for row in rows
    )
    assert rows[0]["score"] == rows[2]["score"]
    assert score_toxicity(documents(spark, []), model).collect() == []

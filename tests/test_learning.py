"""Tests that evaluate the models on held-out data."""

import math
import random
from datetime import UTC, date, datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import col, expr, lit

from rosterdock.learning.file_anomalies import rank_anomalous_files
from rosterdock.learning.file_volume import flag_short_files
from rosterdock.learning.member_match import score_reviews
from rosterdock.plans import learning
from rosterdock.plans.inputs_sql import ACCEPTED_FEED, NAME_DATE
from rosterdock.sources.tables import read_table
from tests.helpers import (
    VALID_ROW,
    row_multiset,
    make_df,
    raw_rows,
    run_sql,
    stored_rows,
    values,
)

TRAINING_CUTOFF = datetime(2026, 2, 10, tzinfo=UTC)
FILES_SQL = f"""(SELECT client_id, file_name, greatest(max(total_rows), 0) AS size,
                    {NAME_DATE} < '2026-02-10' AS is_training
             FROM ingest_audit GROUP BY client_id, file_name)"""


def test_member_match_predicts_holdout_without_label_leakage(spark, medium_dir):
    scored_df = learning.learn_member_match(spark, medium_dir)
    labeled_rows = scored_df.filter("same_person IS NOT NULL").collect()
    assert (
        len(labeled_rows) >= 100
        and fmean(row.predicted == row.same_person for row in labeled_rows) >= 0.85
    )

    reviews_df = read_table(spark, medium_dir, "match_reviews")
    roster_df = read_table(spark, medium_dir, "member_roster")
    flipped_df = reviews_df.withColumn(
        "same_person", col("same_person") == (col("reviewed_at") < TRAINING_CUTOFF)
    )
    rescored_df = score_reviews(flipped_df.repartition(5), roster_df, TRAINING_CUTOFF)
    assert values(rescored_df, "review_id", "predicted") == values(
        scored_df, "review_id", "predicted"
    )


def test_member_match_scores_each_holdout_review_once_on_edge_case_data(spark, odd_dir):
    is_training = (
        "same_person NOT NULL AND reviewed_at < TIMESTAMPTZ '2026-02-10 00:00:00+00'"
    )
    expected = run_sql(
        odd_dir,
        f"SELECT review_id, same_person FROM match_reviews WHERE ({is_training}) IS NOT TRUE",
    )
    scored_df = learning.learn_member_match(spark, odd_dir).filter(
        "score BETWEEN 0 AND 1 AND predicted = (score >= 0.5)"
    )
    assert row_multiset(scored_df.select("review_id", "same_person")) == row_multiset(
        expected
    )


def test_match_score_defaults_to_half_without_labels(spark):
    schema = "review_id long, left_member_id long, right_member_id long, same_person boolean, reviewed_at timestamp"
    scored_df = score_reviews(
        make_df(spark, schema, [(1, 501, 777, None, None)]),
        stored_rows(spark, {}),
        TRAINING_CUTOFF,
    )
    assert values(scored_df, "score") == [0.5]


def test_volume_model_outperforms_client_median_baseline(spark, medium_dir):
    query = f"SELECT client_id, median(size) FROM {FILES_SQL} WHERE is_training GROUP BY ROLLUP (client_id)"
    medians = dict(list(row_multiset(run_sql(medium_dir, query))))
    predictions = learning.learn_file_volume(spark, medium_dir).collect()

    def mean_abs_log_error(predict):
        return fmean(
            abs(math.log1p(row.total_rows) - math.log1p(predict(row)))
            for row in predictions
        )

    baseline_error = mean_abs_log_error(
        lambda row: medians.get(row.client_id, medians[None])
    )
    assert (
        len(predictions) >= 200
        and mean_abs_log_error(lambda row: row.expected_rows) <= 0.8 * baseline_error
    )


def test_volume_model_predicts_positive_counts_for_edge_case_holdout_files(
    spark, odd_dir
):
    expected = run_sql(
        odd_dir,
        f"SELECT client_id, file_name, size FROM {FILES_SQL} WHERE NOT is_training",
    )
    predictions_df = learning.learn_file_volume(spark, odd_dir).filter(
        "expected_rows > 0 AND expected_rows < double('inf')"
    )
    assert row_multiset(
        predictions_df.select("client_id", "file_name", "total_rows")
    ) == row_multiset(expected)


def test_small_file_is_flagged_only_if_its_series_is_usually_larger(spark):
    history = [
        (f"acme_2026-01-{day}_{series}.csv", row_count)
        for day in range(10, 30)
        for series, row_count in ((1, 900), (2, 40))
    ]
    holdout = [("acme_2026-02-11_1.csv", 41), ("acme_2026-02-11_2.csv", 41)]
    audit_df = make_df(
        spark, "file_name string, total_rows bigint", [*history, *holdout]
    ).withColumn("client_id", lit("a"))
    predictions = values(
        flag_short_files(audit_df, date(2026, 2, 10)), "expected_rows", "is_short"
    )
    assert predictions == [(pytest.approx(40), False), (pytest.approx(900), True)]


def test_injected_anomalies_rank_first_without_false_positives(spark):
    # Synthetic files. Three of them contain anomalies that pass validation.
    anomalies = {
        3: ("phone_shape", {"phone": "04101-1234"}),
        11: ("dob_format", {"dob": "23 Jul 1984"}),
        17: ("email_has_at_sign", {"email": None}),
    }
    typical_values = {
        "dob": ["1984-07-23", "1984-07-23", "07/23/1984"],
        "gender": ["F", "M"],
        "phone": ["(100) 555-0101", "1005550101"],
        "email": [*["ada@mail.example"] * 9, None],
    }
    rng, rows = random.Random(2), []
    for file_index in range(25):
        for _ in range(40):
            base_row = {
                field: rng.choice(choices) for field, choices in typical_values.items()
            }
            rows.append(
                {
                    **base_row,
                    **anomalies.get(file_index, ("", {}))[1],
                    "file_path": f"acme_2026-03-02_{file_index}.csv",
                }
            )
    ranked = rank_anomalous_files(raw_rows(spark, *rows)).collect()
    flagged = {row.file_path: row.trait for row in ranked if row.is_anomalous}
    assert flagged == {
        f"acme_2026-03-02_{file_index}.csv": feature
        for file_index, (feature, _) in anomalies.items()
    }
    assert all(
        row.place == 1 + sum(other.score > row.score for other in ranked)
        for row in ranked
    )


def test_large_file_is_not_flagged_for_small_distribution_shift(spark):
    path_expr = "concat('acme_2026-03-02_', id % 2)"
    plan_id_expr = "if(id < 50000 + id % 2 * 3000, 'PLN1', 'PLN2')"
    base_df = spark.range(100_000).select(
        *[lit(value).alias(name) for name, value in VALID_ROW.items()], "id"
    )
    raw_df = base_df.withColumns(
        {"file_path": expr(path_expr), "plan_id": expr(plan_id_expr)}
    )
    assert values(rank_anomalous_files(raw_df), "is_anomalous") == [False, False]


def test_anomaly_score_is_finite_for_each_edge_case_file_with_accepted_rows(
    spark, odd_dir
):
    ranked_df = learning.learn_file_anomalies(spark, odd_dir).filter(
        "abs(score) < double('inf')"
    )
    expected = run_sql(
        odd_dir, f"SELECT file_path, count(*) FROM {ACCEPTED_FEED} GROUP BY 1"
    )
    assert row_multiset(ranked_df.select("file_path", "accepted_rows")) == row_multiset(
        expected
    )

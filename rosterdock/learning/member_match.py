"""Entity resolution model, trained on data steward labels, that predicts whether two member ids are the same person.

Each pair is encoded as binary comparisons of the two members' fields and scored with logistic regression. The ids
themselves are never used as features.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, struct, when

from rosterdock.operators.joins import join_lookup
from rosterdock.schema import PLACEHOLDER_DOB
from rosterdock.sources.tables import materialize

REGULARIZATION = 0.01

# Normalization applied to each field before comparison. Placeholders become null, as they do not identify a person.
_PROFILE_EXPRESSIONS = {
    "first_name": "nullif(lower(trim(first_name)), '')",
    "last_name": "nullif(lower(trim(last_name)), '')",
    "dob": f"nullif(dob, DATE '{PLACEHOLDER_DOB}')",
    "gender": "gender",
    "phone": "if(replace(phone, left(phone, 1), '') = '', NULL, phone)",
    "email": "nullif(lower(trim(email)), '')",
    "zip5": "zip5",
    "plan_id": "plan_id",
    "client_id": "client_id",
}
# SQL predicates on the profiles ``a`` and ``b``. A null counts as neither a match nor a mismatch.
COMPARISONS = {
    **{f"same_{field}": f"a.{field} = b.{field}" for field in _PROFILE_EXPRESSIONS},
    **{
        f"other_{field}": f"a.{field} != b.{field}"
        for field in ("dob", "gender", "phone", "email")
    },
    **{
        f"close_{field}": f"levenshtein(a.{field}, b.{field}, 1) >= 0"
        for field in ("first_name", "last_name")
    },
    **{
        f"far_{field}": f"levenshtein(a.{field}, b.{field}, 2) < 0"
        for field in ("first_name", "last_name")
    },
    "shortened_first_name": "startswith(a.first_name, b.first_name) OR startswith(b.first_name, a.first_name)",
    "swapped_names": "a.first_name = b.last_name AND a.last_name = b.first_name",
    "swapped_day_and_month": "year(a.dob) = year(b.dob) AND day(a.dob) = month(b.dob) AND month(a.dob) = day(b.dob)",
}


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression coefficients: the baseline log odds of a match and a weight for each comparison."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the probability that a compared pair is the same person."""
        log_odds = " + ".join(
            [
                f"{self.intercept}D",
                *(f"{weight}D * {name}" for name, weight in self.weights.items()),
            ]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def compare_pairs(pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add 0/1 comparison features to pairs of ``left_member_id`` and ``right_member_id``.

    A member's profile takes the latest non-null value of each field across its rows. Unknown ids get a null profile.
    """
    latest_values = [
        F.max(when(col(field).isNotNull(), struct("creation_date", field)))[
            field
        ].alias(field)
        for field in _PROFILE_EXPRESSIONS
    ]
    normalized_df = members_df.withColumns(
        {field: expr(sql) for field, sql in _PROFILE_EXPRESSIONS.items()}
    )
    profiles_df = normalized_df.groupBy("member_id").agg(struct(*latest_values))
    joined_df = pairs_df
    for join_key, name in (("left_member_id", "a"), ("right_member_id", "b")):
        joined_df = join_lookup(joined_df, profiles_df.toDF(join_key, name), [join_key])
    feature_exprs = [
        f"int(({condition}) IS TRUE) AS {name}"
        for name, condition in COMPARISONS.items()
    ]
    return joined_df.selectExpr(*pairs_df.columns, *feature_exprs)


def fit_match_model(features_df: DataFrame) -> MatchModel:
    """Fit the model on comparison features labelled with ``same_person``.

    Identical examples are collapsed into weighted rows first, so the cost per iteration does not grow with the number
    of reviews. A pseudocount of 0.5 per class keeps the log odds finite when one class is absent.
    """
    patterns_df = features_df.groupBy(
        array(*COMPARISONS), col("same_person").cast("int")
    ).agg(count("*") * 1.0)
    prior_df = features_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        f"array_repeat(0, {len(COMPARISONS)})", "id", "0.5D"
    )
    train_df = patterns_df.union(prior_df).toDF("outcomes", "label", "weight")
    train_df = materialize(train_df, "match-patterns").withColumn(
        "features", array_to_vector(col("outcomes"))
    )
    model = LogisticRegression(
        regParam=REGULARIZATION, weightCol="weight", tol=1e-4
    ).fit(train_df)
    # Round for reproducibility: the trailing digits depend on task completion order.
    weights = [round(float(weight), 4) for weight in model.coefficients]
    return MatchModel(
        round(model.intercept, 4), dict(zip(COMPARISONS, weights, strict=True))
    )


def score_reviews(
    reviews_df: DataFrame, members_df: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on reviews labelled before ``train_before`` and score the rest, both later and pending reviews."""
    is_training = col("same_person").isNotNull() & coalesce(
        col("reviewed_at") < train_before, lit(False)
    )
    features_df = materialize(compare_pairs(reviews_df, members_df), "compared-pairs")
    model = fit_match_model(features_df.filter(is_training))
    scored_df = features_df.filter(~is_training).select(
        "review_id", "same_person", model.score().alias("score")
    )
    return scored_df.withColumn("predicted", col("score") >= 0.5)

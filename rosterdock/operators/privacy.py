"""De-identify the serving table and measure re-identification risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_date,
    year,
)

from rosterdock.functions.masking import birth_decade, token, zip3
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.operators.reports import count_distinct_members

MIN_GROUP_SIZE = 5
TOKEN_COLUMNS = {
    "member_id": "member_token",
    "first_name": "first_name_token",
    "last_name": "last_name_token",
    "phone": "phone_token",
    "email": "email_token",
}


def pseudonymize(
    members: DataFrame, salt: str, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Replace identifiers with salted hashes that still support joins and counts, and generalize birth date and zip."""
    return members.select(
        *[token(field, salt).alias(name) for field, name in TOKEN_COLUMNS.items()],
        year("dob").alias("birth_year"),
        zip3(col("zip5")).alias("zip3"),
        "gender",
        "plan_id",
        "client_id",
        *passthrough_columns,
    )


def anonymize(members: DataFrame, min_group_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Generalize rows to birth decade, zip3, gender and plan, suppressing the quasi-identifiers of small groups."""
    quasi_identifiers = ["birth_decade", "zip3", "gender"]
    generalized = members.withColumns(
        {"birth_decade": birth_decade(col("dob")), "zip3": zip3(col("zip5"))}
    )
    groups = count_distinct_members(generalized, *quasi_identifiers).selectExpr(
        *quasi_identifiers, f"total_members < {min_group_size} AS suppressed"
    )
    masked_exprs = [
        f"if(suppressed, NULL, {column}) AS {column}" for column in quasi_identifiers
    ]
    return join_lookup(
        generalized, broadcast_if_small(groups), quasi_identifiers
    ).selectExpr(*masked_exprs, "plan_id", "suppressed")


def reidentification_risk(
    members: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count quasi-identifier groups and the members in small groups at each birth date and zip generalization level."""
    dob = col("dob")
    zip_prefix = zip3(col("zip5")).cast("int")
    levels = {
        "exact": (unix_date(dob), col("zip5")),
        "year": (year(dob), zip_prefix),
        "decade": (birth_decade(dob), zip_prefix),
    }
    level_structs = [
        struct(
            lit(level).alias("detail"), dob_expr.alias("born"), zip_expr.alias("place")
        )
        for level, (dob_expr, zip_expr) in levels.items()
    ]
    group_key = ["detail", "born", "place", "gender"]
    memberships = members.select(
        inline(array(*level_structs)), "gender", "member_id"
    ).distinct()
    group_sizes = memberships.groupBy(*group_key).agg(count("*").alias("size"))
    is_small = col("size") < min_group_size
    group_stats = group_sizes.groupBy("detail").agg(
        count("*").alias("group_count"),
        count_if(col("size") == 1).alias("single_groups"),
        count_if(is_small).alias("small_groups"),
    )
    at_risk_counts = count_distinct_members(
        join_lookup(memberships, group_sizes.filter(is_small), group_key, "left_semi"),
        "detail",
    )
    all_levels = members.sparkSession.range(1).select(
        explode(lit(list(levels))).alias("detail")
    )
    return (
        all_levels.join(group_stats, "detail", "left")
        .join(
            at_risk_counts.withColumnRenamed("total_members", "members_at_risk"),
            "detail",
            "left",
        )
        .fillna(0)
    )

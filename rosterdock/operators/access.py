"""Per-role views of the serving table that enforce column-level access policies."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from rosterdock.functions.masking import mask, token
from rosterdock.operators.joins import broadcast_if_small
from rosterdock.schema import MEMBER_FIELDS

# Access modes a role can be granted on a field, from least to most restrictive. Any other value hides the field.
ACCESS_MODES = ("show", "mask", "hash")
# Number of buckets for the member-role join, which keeps it parallel even if the roles are not broadcast.
_SLICES = 1024


def _resolve_grants(policies: DataFrame) -> DataFrame:
    """Return each ``role_name`` with its ``grants``: the strictest access mode per field, or null if it is hidden."""
    modes = lit(list(ACCESS_MODES))
    position = array_position(modes, col("treatment")).cast("int")
    strictness = when(position > 0, position).otherwise(len(ACCESS_MODES) + 1)
    strictest_modes = [
        try_element_at(
            modes, F.max(when(col("field_name") == field, strictness))
        ).alias(field)
        for field in MEMBER_FIELDS
    ]
    return policies.groupBy("role_name").agg(struct(*strictest_modes).alias("grants"))


def iter_role_grants(policies: DataFrame) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield each role with a mapping from its visible fields to their access modes."""
    for role, grants in _resolve_grants(policies).toLocalIterator():
        yield role, {field: mode for field, mode in grants.asDict().items() if mode}


def _apply_access_mode(field: str, mode: str, salt: str) -> Column:
    if mode == "hash":
        return token(field, salt)
    text = col(field).cast("string")
    return mask(text) if mode == "mask" else text


def build_role_view(
    members: DataFrame, grants: Mapping[str, str], salt: str
) -> DataFrame:
    """Select ``client_id`` plus the granted fields as strings, applying their access modes. Omit hidden fields."""
    return members.select(
        "client_id",
        *[
            _apply_access_mode(field, mode, salt).alias(field)
            for field, mode in grants.items()
        ],
    )


def build_combined_role_view(
    members: DataFrame,
    policies: DataFrame,
    salt: str,
    passthrough_cols: Sequence[str] = ("client_id",),
) -> DataFrame:
    """Combine all role views: one row per input row and ``role_name``, with that role's hidden fields set to null."""
    roles = _resolve_grants(policies).withColumn(
        "_slice", explode(sequence(lit(0), lit(_SLICES - 1)))
    )
    bucketed_members = members.withColumn(
        "_slice", pmod(F.hash(*members.columns), lit(_SLICES))
    )

    def apply_grant(field: str) -> Column:
        mode_cases = [
            when(col(f"grants.{field}") == mode, _apply_access_mode(field, mode, salt))
            for mode in ACCESS_MODES
        ]
        return coalesce(*mode_cases).alias(field)

    return bucketed_members.join(broadcast_if_small(roles), "_slice").select(
        "role_name", *passthrough_cols, *map(apply_grant, MEMBER_FIELDS)
    )


def view_name(role: str) -> str:
    """Return a role's view name. Role names that need sanitizing get a hash suffix to avoid collisions."""
    sanitized_role = re.sub(r"[^a-z0-9_]", "_", role.lower())
    suffix = (
        ""
        if sanitized_role == role
        else "_" + hashlib.sha256(role.encode()).hexdigest()[:12]
    )
    return f"members_for_{sanitized_role}{suffix}"


def register_role_views(
    members: DataFrame, policies: DataFrame, salt: str
) -> dict[str, str]:
    """Register one temporary view per role and return the view names keyed by role."""
    views = {}
    for role, grants in iter_role_grants(policies):
        views[role] = view_name(role)
        build_role_view(members, grants, salt).createOrReplaceTempView(views[role])
    return views

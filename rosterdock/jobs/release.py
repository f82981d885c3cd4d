"""Release a warehouse to consumers: role-based views, surrogate keys, and a dummy feed for lower environments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rosterdock.functions.text import folder_label
from rosterdock.jobs.surrogates import MAPPING_TABLE, rebuild_mapping
from rosterdock.operators.access import (
    iter_role_grants,
    build_combined_role_view,
    view_name,
)
from rosterdock.operators.dummy_identities import with_dummy_identities
from rosterdock.operators.joins import join_lookup
from rosterdock.sources.store import TableStore
from rosterdock.sources.warehouse import MEMBERS, Warehouse

VIEWS = "role_views"
DUMMY_FEED = "dummy_feed"


@dataclass(frozen=True)
class Release:
    """The stores for one release: consumer-facing ``tables`` and the ``vault`` holding the surrogate key mapping."""

    tables: TableStore
    vault: TableStore

    def register_views(self, policies: DataFrame) -> dict[str, str]:
        """Register a temporary view per role, excluding its hidden columns, and return the view names by role."""
        combined_df = self.tables.read(VIEWS)
        view_names = {}
        for role, grants in iter_role_grants(policies):
            view_names[role] = view_name(role)
            role_df = combined_df.filter(
                (col("role") == folder_label(lit(role))) & (col("role_name") == role)
            )
            role_df.select(
                "surrogate_key", "client_id", *grants
            ).createOrReplaceTempView(view_names[role])
        return view_names


def release_warehouse(
    warehouse: Warehouse,
    policies: DataFrame,
    salt: str,
    release: Release,
    previous_vault: TableStore | None = None,
    feed: DataFrame | None = None,
    secret: str | None = None,
) -> dict[str, str]:
    """Release the current serving table to new stores and return the view names by role.

    IDs keep their surrogate keys from ``previous_vault``. IDs erased since then appear in no file of the new release;
    delete the previous release once its readers have migrated. The output is partitioned by role.
    A raw ``feed``, if given, is written with dummy identities derived from ``secret``. The secret and salt are not stored.
    """
    if release.tables.latest_version() or release.vault.latest_version():
        raise ValueError(
            "Earlier versions could hold erased members; release into new folders."
        )
    members = warehouse.read(MEMBERS)
    rebuild_mapping(release.vault, members, previous_vault)
    keyed_df = join_lookup(
        members,
        release.vault.read(MAPPING_TABLE).select("member_id", "surrogate_key"),
        ["member_id"],
    )
    combined_df = build_combined_role_view(
        keyed_df, policies, salt, ("surrogate_key", "client_id")
    )
    with release.tables.transaction("release") as transaction:
        transaction.replace(
            VIEWS,
            combined_df.withColumn("role", folder_label(col("role_name"))),
            ["role"],
            gather=False,
        )
        if feed is not None:
            transaction.append(DUMMY_FEED, with_dummy_identities(feed, secret))
    return release.register_views(policies)

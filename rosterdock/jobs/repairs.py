"""Repair quarantined rows and duplicate keys left by earlier loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, map_from_entries, struct, try_element_at

from rosterdock.jobs.erasure import exclude_erased_rows
from rosterdock.jobs.load import STANDARD_LOAD, LoadSettings, validate_rows, merge_into
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.operators.merge import deduplicate_by_key
from rosterdock.operators.validation import filter_accepted, repair_common_faults
from rosterdock.schema import (
    DELETE,
    INSERT,
    LINEAGE_COLUMNS,
    MEMBER_KEY,
    RECORD_COLUMNS,
)
from rosterdock.session import run_concurrently, sized_shuffles
from rosterdock.sources.tables import reused
from rosterdock.sources.warehouse import (
    MEMBERS,
    QUARANTINE,
    RELEASED,
    Warehouse,
    added_columns,
)


def replay_quarantine(
    warehouse: Warehouse,
    repair: Callable[[DataFrame], DataFrame] = repair_common_faults,
    settings: LoadSettings = STANDARD_LOAD,
) -> None:
    """Repair the raw text of quarantined rows and move those that are now valid to the serving table, in one commit.

    Values for the table's added columns are carried over. Rows with an unparsable value in one of them stay quarantined.
    """
    with warehouse.transaction("replay quarantine") as transaction:
        quarantined_df = transaction.read(QUARANTINE)
        added_types = added_columns(transaction)
        raw_added_columns = [
            try_element_at(map_from_entries("raw_added"), lit(name)).alias(name)
            for name in added_types
        ]
        raw_df = quarantined_df.select(
            "raw.*",
            *raw_added_columns,
            "file_path",
            *LINEAGE_COLUMNS,
            struct(*quarantined_df.columns).alias("_held"),
        )
        accepted_df = filter_accepted(
            validate_rows(
                repair(raw_df), replace(settings, enforce_types=True), added_types
            )
        )
        with (
            reused(
                exclude_erased_rows(
                    accepted_df, transaction, settings.erasure_requests
                ),
                quarantined_df,
            ) as released_df,
            sized_shuffles(quarantined_df, released_df, transaction.read(MEMBERS)),
        ):
            release_log = released_df.selectExpr(
                *RECORD_COLUMNS, "file_path", "_held.quarantine_reason AS former_reason"
            )
            run_concurrently(
                warehouse.spark,
                lambda: transaction.append(RELEASED, release_log),
                lambda: transaction.change(
                    QUARANTINE,
                    released_df.select("_held.*", lit(DELETE).alias("change_type")),
                ),
                lambda: merge_into(transaction, released_df, settings.merge_rule),
            )


def repair_duplicate_keys(warehouse: Warehouse) -> None:
    """Deduplicate the serving table by key, emitting deletes and inserts so change feed consumers stay in sync."""
    with warehouse.transaction("repair repeated keys") as transaction:
        members = transaction.read(MEMBERS)
        duplicate_keys = (
            members.groupBy(*MEMBER_KEY).count().filter("count > 1").drop("count")
        )
        duplicates = join_lookup(
            members, broadcast_if_small(duplicate_keys), MEMBER_KEY, "left_semi"
        )
        deletes = duplicates.withColumn("change_type", lit(DELETE))
        deduped_df = deduplicate_by_key(duplicates).drop("stored_rows")
        inserts = deduped_df.withColumn("change_type", lit(INSERT))
        transaction.change(
            MEMBERS, deletes.unionByName(inserts, allowMissingColumns=True)
        )

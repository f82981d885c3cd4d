"""Plans for PII protection: pseudonymization, anonymization, role-based views and erasure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterdock.functions.times import utc_midnight
from rosterdock.jobs import erasure, surrogates
from rosterdock.jobs.load import run_load
from rosterdock.jobs.release import VIEWS, Release, release_warehouse
from rosterdock.jobs.tokenized import TokenizedWarehouse
from rosterdock.operators import privacy
from rosterdock.operators.access import register_role_views, build_combined_role_view
from rosterdock.operators.audit import identifiers_in_file_names
from rosterdock.operators.dummy_identities import with_dummy_identities
from rosterdock.operators.erasure import (
    summarize_blocked_rows,
    summarize_erasure_impact,
    with_blocked_flag,
)
from rosterdock.operators.joins import join_lookup
from rosterdock.plans.inputs import (
    read_accepted_feed,
    create_store,
    read_roster_and_changes,
    create_roster_warehouse,
)
from rosterdock.schema import MEMBER_FIELDS
from rosterdock.session import repartition_small_input, new_scratch_path
from rosterdock.sources.files import HadoopFolder
from rosterdock.sources.store import TableStore
from rosterdock.sources.tables import (
    materialize,
    split_by_time,
    read_table,
    reused,
    write_table,
)
from rosterdock.sources.warehouse import MEMBERS

# For demos only. Use a secret salt with real data.
DEMO_SALT = "demo-salt"
SECOND_TOKENIZED_BATCH_AT = utc_midnight(date(2026, 3, 15))


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_roster")


def _read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "erasure_requests")


def pseudonymize_roster(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Write a copy of the roster with identifiers replaced by salted hashes, which still support joins and counts."""
    return materialize(
        privacy.pseudonymize(_read_roster(spark, data_dir), salt),
        "pseudonymized-members",
    )


def surrogate_keys(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Assign surrogate keys to roster IDs, then change feed IDs; write the keyed roster and return the mapping."""
    roster_df, changes_df = read_roster_and_changes(spark, data_dir)
    vault = create_store(spark, "key-vault")
    for batch_df in (roster_df, changes_df):
        surrogates.extend_mapping(vault, batch_df)
    mapping_df = vault.read(surrogates.MAPPING_TABLE)
    write_table(
        surrogates.with_surrogate_keys(roster_df, mapping_df),
        output_path or new_scratch_path(spark, "members-by-surrogate"),
    )
    return mapping_df


def anonymized_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an irreversibly anonymized copy of the roster, without identifiers, for development and testing."""
    return materialize(
        privacy.anonymize(_read_roster(spark, data_dir)), "anonymized-members"
    )


def dummy_identity_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a raw feed of synthetic identities that loads like the original. The secret used is not persisted."""
    return materialize(
        with_dummy_identities(
            repartition_small_input(read_table(spark, data_dir, "member_feed"))
        ),
        "dummy-feed",
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who remain identifiable at each generalization level."""
    return privacy.reidentification_risk(_read_roster(spark, data_dir))


def role_views(spark: SparkSession, data_dir: str, salt: str = DEMO_SALT) -> DataFrame:
    """Register a roster view for each role and return their combined rows, with hidden fields set to null."""
    roster_df = _read_roster(spark, data_dir)
    policies_df = read_table(spark, data_dir, "access_policies")
    register_role_views(roster_df, policies_df, salt)
    return build_combined_role_view(roster_df, policies_df, salt)


def warehouse_release(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Release the roster, load the feed, apply erasures, publish a replacement release, and return its role views."""
    warehouse = create_roster_warehouse(spark, data_dir)
    policies_df = read_table(spark, data_dir, "access_policies")
    feed_df = read_table(spark, data_dir, "member_feed")
    second_release = Release(
        create_store(spark, "release"), create_store(spark, "key-vault")
    )
    with HadoopFolder.temporary(spark, "superseded-release") as temp_dir:
        first_release = Release(
            TableStore(spark, f"{temp_dir}/release"),
            TableStore(spark, f"{temp_dir}/key-vault"),
        )
        release_warehouse(warehouse, policies_df, salt, first_release)
        run_load(warehouse, feed_df)
        erasure.erase_members(warehouse, _read_erasure_requests(spark, data_dir))
        release_warehouse(
            warehouse,
            policies_df,
            salt,
            second_release,
            first_release.vault,
            repartition_small_input(feed_df),
        )
    release_numbers_df = second_release.vault.read(surrogates.MAPPING_TABLE).selectExpr(
        "surrogate_key", "load_no AS release_no"
    )
    views_df = join_lookup(
        second_release.tables.read(VIEWS), release_numbers_df, ["surrogate_key"]
    )
    return views_df.select(
        "role_name", "surrogate_key", "release_no", "client_id", *MEMBER_FIELDS
    )


def tokenized_ingest(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Load the feed in two batches into a tokenized serving table and return it with the vault's plaintext values."""
    warehouse = TokenizedWarehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        new_scratch_path(spark, "token-vault"),
    )
    for batch_df in split_by_time(
        read_table(spark, data_dir, "member_feed"),
        "landed_at",
        [SECOND_TOKENIZED_BATCH_AT],
    ):
        warehouse.load(batch_df, salt)
    return warehouse.reveal(warehouse.read(MEMBERS).drop("ingestion_time"))


def audit_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited files whose names contain a member ID or phone number."""
    return identifiers_in_file_names(
        read_table(spark, data_dir, "ingest_audit"), _read_roster(spark, data_dir)
    )


def erasure_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each erasure request would delete from the roster, as a dry run for review."""
    return summarize_erasure_impact(
        _read_roster(spark, data_dir), _read_erasure_requests(spark, data_dir)
    )


def erase_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply member and client erasure requests to the serving table and return the remaining rows."""
    warehouse = create_roster_warehouse(spark, data_dir)
    erasure.erase_members(warehouse, _read_erasure_requests(spark, data_dir))
    return warehouse.read(MEMBERS)


def erase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the requested members and clients from the snapshot, change feed and quarantine, and count deleted rows."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("member_roster", "roster_changes", "quarantine_log")
    }
    purged_store = create_store(spark, "purged")
    erasure.purge_tables(tables, _read_erasure_requests(spark, data_dir), purged_store)
    return erasure.build_purge_report(tables, purged_store)


def erasure_suppression(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write only the rows that would not reintroduce erased data, and count passed and blocked rows per file."""
    feed_df = read_accepted_feed(spark, data_dir)
    with reused(
        with_blocked_flag(feed_df, _read_erasure_requests(spark, data_dir)), feed_df
    ) as flagged_df:
        write_table(
            flagged_df.filter("NOT is_blocked").drop("is_blocked"),
            output_path or new_scratch_path(spark, "passed-rows"),
        )
        return materialize(summarize_blocked_rows(flagged_df), "blocked-rows")

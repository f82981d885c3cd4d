"""Load a batch of raw rows into the serving, quarantine and audit tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from rosterdock.jobs.erasure import exclude_erased_rows
from rosterdock.operators import client_rules
from rosterdock.operators.audit import audit_files, require_no_member_fields
from rosterdock.operators.deliveries import with_misrouted_flag
from rosterdock.operators.joins import join_lookup
from rosterdock.operators.merge import (
    INSERTED_BY,
    PACKED_KEY,
    REFRESHED_BY,
    STANDARD_RULE,
    MergeRule,
    as_inserts,
    has_skewed_key,
    match_target_rows,
    compute_merge_changes,
    merge_whole,
    deduplicate_batch,
)
from rosterdock.operators.validation import (
    REGISTERED_TYPES_CHECK,
    STANDARD_CHECKS,
    Check,
    filter_accepted,
    rejected,
    validate,
    cast_added_columns,
    with_lineage,
    with_raw_text,
)
from rosterdock.session import run_concurrently, sized_shuffles, repartition_small_input
from rosterdock.sources.store import Transaction
from rosterdock.sources.tables import reused
from rosterdock.sources.warehouse import (
    AUDIT,
    MEMBERS,
    QUARANTINE,
    Warehouse,
    added_columns,
)

CLIENT_RULES = Check("Failed client rules", "size(failed_rules) > 0")
OWN_FOLDER = Check("Not in a source path of an active client", "is_astray")


@dataclass(frozen=True)
class LoadSettings:
    """Settings for validating raw rows and merging them into the serving table.

    gates: batch-level checks that raise to reject the entire raw batch; see ``jobs.gates``.
    checks, merge_rule: the row-level validation checks and the rule for merging accepted rows.
    keep_rejected: whether to write rejected rows to the quarantine table. The audit counts them either way.
    date_column, recover_names: how a row's client and date are derived; see ``with_lineage``.
    enforce_types: whether to reject rows with an unparsable value in an added column. Otherwise the value becomes null.
    client_folders: the allowed ``folder`` values for each ``client_id``. Rows from other folders are rejected.
    client_rules: a table of per-client transformations and checks, applied before the standard ones.
    erasure_requests: members and clients whose rows are audited but not stored, in addition to those already erased.
    """

    gates: Sequence[Callable[[DataFrame], None]] = ()
    checks: Sequence[Check] = STANDARD_CHECKS
    merge_rule: MergeRule = STANDARD_RULE
    keep_rejected: bool = True
    date_column: str | None = None
    recover_names: bool = False
    enforce_types: bool = False
    client_folders: DataFrame | None = None
    client_rules: DataFrame | None = None
    erasure_requests: DataFrame | None = None

    def by_arrival(self, timestamp_column: str = "landed_at") -> LoadSettings:
        """Return settings that apply rows in ``timestamp_column`` order, regardless of which batch they are in."""
        return replace(
            self, merge_rule=replace(self.merge_rule, arrival=timestamp_column)
        )


STANDARD_LOAD = LoadSettings()


def get_extra_columns(warehouse: Warehouse, settings: LoadSettings) -> list[str]:
    """Return the columns to read beyond the nine standard fields: added serving columns and the date column."""
    date_columns = [settings.date_column] if settings.date_column else []
    return list(dict.fromkeys([*added_columns(warehouse.snapshot()), *date_columns]))


def run_load(
    warehouse: Warehouse,
    raw: DataFrame,
    settings: LoadSettings = STANDARD_LOAD,
    run_id: str | None = None,
) -> int:
    """Load raw rows (the nine string fields and ``file_path``) in one commit and return its version."""
    with warehouse.transaction("load", run_id) as transaction:
        load_batch(transaction, raw, settings)
    return transaction.version


def run_merge(
    warehouse: Warehouse, rows: DataFrame, rule: MergeRule = STANDARD_RULE
) -> int:
    """Merge already accepted rows into the serving table in one commit and return its version."""
    with warehouse.transaction("merge") as transaction, sized_shuffles(
        rows, transaction.read(MEMBERS)
    ):
        merge_into(transaction, rows, rule)
    return transaction.version


def load_batch(
    transaction: Transaction,
    raw: DataFrame,
    settings: LoadSettings = STANDARD_LOAD,
    manifest: DataFrame | None = None,
) -> None:
    """Quarantine, audit and merge a batch, reading and cleaning it only once.

    Columns added to the serving table are cast from strings to their stored types and merged too. ``manifest`` provides
    each file's checksum for the audit.
    """
    validate_and_route_batch(
        transaction,
        raw,
        partial(merge_into, transaction, rule=settings.merge_rule),
        settings,
        manifest,
    )


def validate_and_route_batch(
    transaction: Transaction,
    raw: DataFrame,
    write_accepted: Callable[[DataFrame], object],
    settings: LoadSettings = STANDARD_LOAD,
    manifest: DataFrame | None = None,
) -> None:
    """Validate and audit a batch, quarantine rejected rows and pass accepted rows to ``write_accepted``."""
    for gate in settings.gates:
        gate(raw)
    added_types = _get_present_added_columns(raw, transaction)
    rows = with_lineage(
        repartition_small_input(raw), settings.date_column, settings.recover_names
    )
    with reused(validate_rows(rows, settings, added_types), raw) as checked:
        retained_df = exclude_erased_rows(
            checked, transaction, settings.erasure_requests
        )
        # The first action materializes the cache, so run it before the concurrent writes.
        if settings.keep_rejected:
            append_quarantine(transaction, retained_df)
        else:
            checked.count()
        accepted_df = filter_accepted(retained_df).select(
            *settings.merge_rule.columns, *added_types
        )
        write_audit = partial(append_audit, transaction, checked, manifest)
        with sized_shuffles(checked, transaction.read(MEMBERS)):
            run_concurrently(
                transaction.spark, partial(write_accepted, accepted_df), write_audit
            )


def _get_present_added_columns(
    rows: DataFrame, transaction: Transaction
) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in added_columns(transaction).items()
        if name in rows.columns
    }


def _ingestion_metadata(transaction: Transaction) -> dict[str, Column]:
    return {"ingestion_time": lit(transaction.time), "run_id": lit(transaction.run_id)}


def append_quarantine(transaction: Transaction, checked: DataFrame) -> None:
    """Append rows that failed validation to the quarantine table."""
    # Rebalance to avoid small files: each task rejects only a few rows and would otherwise write its own file.
    transaction.append(
        QUARANTINE,
        rejected(checked)
        .hint("rebalance")
        .withColumns(_ingestion_metadata(transaction)),
    )


def append_audit(
    transaction: Transaction, checked: DataFrame, manifest: DataFrame | None = None
) -> None:
    """Append one audit row per source file in the validated batch."""
    audit_df = audit_files(checked).withColumns(
        {**_ingestion_metadata(transaction), "run_user": lit(transaction.user)}
    )
    if manifest is not None:
        audit_df = join_lookup(
            audit_df, manifest.select("file_path", "checksum"), ["file_path"]
        )
    transaction.append(AUDIT, require_no_member_fields(audit_df))


def validate_rows(
    rows: DataFrame, settings: LoadSettings, added_types: Mapping[str, str]
) -> DataFrame:
    """Cast the columns in ``added_types`` and run all configured checks. Expects raw rows with lineage columns."""
    checks = list(settings.checks)
    if added_types:
        rows = cast_added_columns(rows, added_types)
        checks += [REGISTERED_TYPES_CHECK] if settings.enforce_types else []
    if settings.client_folders is not None:
        rows = with_misrouted_flag(rows, settings.client_folders)
        checks.append(OWN_FOLDER)
    if settings.client_rules is not None:
        rows = client_rules.transform_and_check(
            with_raw_text(rows), settings.client_rules
        )
        checks.append(CLIENT_RULES)
    return validate(rows, checks)


def merge_into(
    transaction: Transaction, rows: DataFrame, rule: MergeRule = STANDARD_RULE
) -> None:
    """Upsert accepted rows into the serving table. Only changed rows get a new timestamp."""
    rule = rule.also_refreshing(*_get_present_added_columns(rows, transaction))
    upsert(transaction, deduplicate_batch(rows, rule, packed=True), rule)


def upsert(
    transaction: Transaction, deduped_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Merge one row per key into the serving table, finding matches in a single scan. Return the change rows."""
    if rule.arrival:
        transaction.add_columns(
            MEMBERS, deduped_df.select(INSERTED_BY, REFRESHED_BY).schema
        )
    batch_df = deduped_df.drop(*PACKED_KEY)
    if not transaction.has_rows(MEMBERS):
        return transaction.change(MEMBERS, as_inserts(batch_df, transaction.time))
    if _should_use_single_join(transaction, batch_df, rule):
        merged_df = merge_whole(
            transaction.read_for_update(MEMBERS), deduped_df, transaction.time, rule
        )
        with reused(merged_df, merged_df) as cached_df:
            unchanged_df = cached_df.filter("change_type IS NULL").drop("change_type")
            return transaction.change(
                MEMBERS,
                cached_df.filter("change_type IS NOT NULL"),
                unchanged=unchanged_df,
            )
    with reused(batch_df, batch_df) as source_df:
        target_df = transaction.read_for_update(MEMBERS, source_df, rule.key)
        matches = match_target_rows(target_df, source_df, transaction.time, rule)
        with reused(matches, matches) as cached_matches:
            return transaction.change(
                MEMBERS,
                compute_merge_changes(
                    cached_matches, source_df, transaction.time, rule
                ),
            )


def _should_use_single_join(
    transaction: Transaction, batch_df: DataFrame, rule: MergeRule
) -> bool:
    """Return True unless the batch needs type widening, is tiny relative to the table, or the table has key skew."""
    table = transaction.tables[MEMBERS]
    return (
        {field.simpleString() for field in batch_df.schema}
        <= {field.simpleString() for field in table.schema}
        and not transaction.dwarfs(MEMBERS, batch_df)
        and not has_skewed_key(transaction.read(MEMBERS), table.n_rows, rule)
    )

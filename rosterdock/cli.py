"""Command-line interface with one subcommand per job, operating on the tables under ``--warehouse``."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rosterdock import schema
from rosterdock.jobs import erasure, gates, maintenance, migrations, publishing, repairs
from rosterdock.jobs.batch import BATCH_LOAD, run_batch
from rosterdock.jobs.configured import Clients, run_configured
from rosterdock.jobs.failures import FailureLog
from rosterdock.jobs.followers import MemberTotals
from rosterdock.jobs.load import STANDARD_LOAD, LoadSettings
from rosterdock.jobs.release import Release, release_warehouse
from rosterdock.jobs.tokenized import TokenizedWarehouse
from rosterdock.operators import layouts, monitoring, privacy, reports
from rosterdock.operators.erasure import summarize_erasure_impact
from rosterdock.operators.quarantine import count_daily_rejections
from rosterdock.plans import catalog
from rosterdock.session import build_session
from rosterdock.sources.csv_text import read_csv, read_chunks
from rosterdock.sources.landing import run_with_sanitized_file_names
from rosterdock.sources.store import TableStore
from rosterdock.sources.tables import read_configuration
from rosterdock.sources.warehouse import AUDIT, MEMBERS, QUARANTINE, Warehouse
from rosterdock.streaming.ingest import ingest_folder

Results = dict[str, DataFrame]

MAX_DISPLAY_ROWS = 50
# Read the salt from the environment because command-line arguments are visible to other users on the host.
SALT_ENV_VAR = "ROSTERDOCK_SALT"
OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "folder of the serving, quarantine and audit tables",
    },
    "--landing": {
        "required": True,
        "help": "folder into which clients drop their files",
    },
    "--sources": {"required": True, "help": "table of the clients' settings"},
    "--registry": {"required": True, "help": "table of the registered file layouts"},
    "--paths": {
        "required": True,
        "help": "table of the folders that each client's files are taken from",
    },
    "--policies": {"required": True, "help": "table of what each role may see"},
    "--vault": {
        "required": True,
        "help": "folder of the mapping back to the members, which few may read",
    },
    "--previous-vault": {
        "help": "the vault of the release before, whose surrogate keys are kept"
    },
    "--dummies-of": {
        "help": "a landing folder whose rows are released too, with dummy identities"
    },
    "--replay": {
        "action": "store_true",
        "help": "first release the quarantined rows that the settings now allow",
    },
    "--requests": {"required": True, "help": "table of erasure requests"},
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--to-version": {
        "required": True,
        "type": int,
        "help": "the version to go back to",
    },
    "--to": {"required": True, "help": "folder of the tables to write"},
    "--members": {"required": True, "help": "the serving table to take over"},
    "--audit": {"help": "the audit table to take over"},
    "--format": {
        "default": "parquet",
        "help": "the Spark data source that reads them (default: parquet)",
    },
    "--by": {
        "default": "client_id",
        "choices": ("client_id", "plan_id", "zip5"),
        "help": "what to count members by",
    },
    "--by-client": {
        "action": "store_true",
        "help": "partition by client within each date",
    },
    "--since-version": {
        "type": int,
        "default": 1,
        "help": "the first commit to read (default: 1)",
    },
    "--add-new-columns": {
        "action": "store_true",
        "help": "give the serving table every column that the files bring",
    },
    "--checkpoint": {
        "help": "the stream's memory of files taken (default: _checkpoint in the warehouse)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "cut a large backlog into micro-batches of this many files",
    },
    "--every": {
        "help": "keep running, and look for new files at this interval, such as '5 minutes'"
    },
    "--rules": {"help": "table of per-client checks and transformations"},
    "--date-column": {
        "help": "for a backfill: the column whose date goes before the one in the file name"
    },
    "--recover-names": {
        "action": "store_true",
        "help": "admit client ids that hold underscores",
    },
    "--strict-dob": {
        "action": "store_true",
        "help": "fail, and load nothing, on an impossible birth date",
    },
    "--max-folders": {
        "type": int,
        "default": maintenance.MAX_FOLDERS,
        "help": "tolerated number of appended folders",
    },
    "--dry-run": {"action": "store_true", "help": "change nothing"},
    "--version": {"type": int, "help": "read this version instead of the latest"},
    "--out": {
        "help": "new folder for the whole results as Parquet (default: print their first rows)"
    },
    "statement": {
        "help": "a Spark SQL query on the views members, quarantine and audit"
    },
    "name": {
        "choices": catalog(),
        "metavar": "name",
        "help": "one of the plans listed below",
    },
}
LOAD_OPTIONS = (
    "--warehouse",
    "--landing",
    "--rules",
    "--date-column",
    "--recover-names",
    "--strict-dob",
)


def _open_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    """Open the warehouse, or exit if it has no commits so a mistyped path is not mistaken for an empty warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.latest_version():
        raise SystemExit(f"Nothing has been loaded into {warehouse.root}.")
    return warehouse


def _with_client_rules(
    spark: SparkSession, options: argparse.Namespace, defaults: LoadSettings
) -> LoadSettings:
    rules = (
        read_configuration(spark, options.rules, schema.RULE_SCHEMA)
        if options.rules
        else None
    )
    return replace(defaults, client_rules=rules)


def _build_load_settings(
    spark: SparkSession, options: argparse.Namespace, defaults: LoadSettings
) -> LoadSettings:
    return replace(
        _with_client_rules(spark, options, defaults),
        gates=[gates.require_parsable_dobs] if options.strict_dob else [],
        date_column=options.date_column,
        recover_names=options.recover_names,
    )


def _get_failure_log(warehouse: TableStore) -> FailureLog:
    return FailureLog(warehouse.spark, f"{warehouse.root}/failures")


def _get_checkpoint_path(warehouse: Warehouse, options: argparse.Namespace) -> str:
    return options.checkpoint or f"{warehouse.root}/_checkpoint"


def _get_salt() -> str:
    if not (salt := os.environ.get(SALT_ENV_VAR)):
        raise SystemExit(f"Set {SALT_ENV_VAR} to a secret text.")
    return salt


def _read_sources_and_registry(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    sources = read_configuration(spark, options.sources, schema.SOURCE_SCHEMA)
    return sources, read_configuration(spark, options.registry, schema.REGISTRY_SCHEMA)


def _print_rejected_columns(rejected_columns: Mapping[str, str]) -> None:
    for column, reason in rejected_columns.items():
        print(f"No column was added for {column!r}: {reason}.")


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a warehouse from another system's serving and audit tables."""
    paths = {
        name: path
        for name, path in ((MEMBERS, options.members), (AUDIT, options.audit))
        if path
    }
    tables = {
        name: spark.read.format(options.format).load(path)
        for name, path in paths.items()
    }
    Warehouse(spark, options.warehouse).adopt(**tables)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream all files not yet recorded in the checkpoint into the tables, then stop."""
    warehouse = Warehouse(spark, options.warehouse)
    with _get_failure_log(warehouse).watching("ingest") as run_id:
        settings = _build_load_settings(spark, options, STANDARD_LOAD)
        checkpoint = _get_checkpoint_path(warehouse, options)
        if options.add_new_columns:
            _print_rejected_columns(
                migrations.add_inferred_columns(
                    warehouse, read_chunks(spark, options.landing)
                )
            )
        ingest_folder(
            warehouse,
            options.landing,
            checkpoint,
            settings,
            options.files_per_batch,
            run_id,
            options.every,
        )


def batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new or modified files whose name and checksum are not in the audit table."""
    warehouse = Warehouse(spark, options.warehouse)
    with _get_failure_log(warehouse).watching("batch") as run_id:
        run_batch(
            warehouse,
            options.landing,
            _build_load_settings(spark, options, BATCH_LOAD),
            run_id,
            options.files_per_batch,
        )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new files using each client's source path, layout and rules, and route the rows to its destination."""
    warehouse = Warehouse(spark, options.warehouse)
    destinations = TableStore(spark, options.to)
    with _get_failure_log(warehouse).watching("run") as run_id:
        sources, registry = _read_sources_and_registry(spark, options)
        paths = read_configuration(spark, options.paths, schema.SOURCE_PATH_SCHEMA)
        config = Clients(
            sources,
            paths,
            registry,
            _with_client_rules(spark, options, STANDARD_LOAD).client_rules,
        )
        if options.replay:
            repairs.replay_quarantine(
                warehouse, lambda raw_df: raw_df, config.load_settings(options.landing)
            )
        checkpoint = _get_checkpoint_path(warehouse, options)
        _print_rejected_columns(
            run_configured(
                warehouse, options.landing, checkpoint, config, destinations, run_id
            )
        )


def tokenize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load files into a tokenized serving table and store the original values in a vault. Requires ROSTERDOCK_SALT."""
    warehouse = TokenizedWarehouse(spark, options.warehouse, options.vault)
    salt = _get_salt()
    with _get_failure_log(warehouse).watching("tokenize") as run_id:
        landing = options.landing
        run_with_sanitized_file_names(
            spark,
            landing,
            lambda: warehouse.load(read_csv(spark, [landing]), salt, run_id),
        )


def release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write per-role views with surrogate keys and an optional dummy feed to new folders. Requires ROSTERDOCK_SALT."""
    stores = Release(TableStore(spark, options.to), TableStore(spark, options.vault))
    previous_vault = (
        TableStore(spark, options.previous_vault) if options.previous_vault else None
    )
    policies = read_configuration(spark, options.policies, schema.POLICY_SCHEMA)
    feed = read_csv(spark, [options.dummies_of]) if options.dummies_of else None
    release_warehouse(
        _open_existing_warehouse(spark, options),
        policies,
        _get_salt(),
        stores,
        previous_vault,
        feed,
    )


def report(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Report member counts per client, member id blocks, top zip codes and per-file error rates."""
    snapshot = _open_existing_warehouse(spark, options).snapshot(options.version)
    return {
        "members_by_client": reports.count_distinct_members(
            snapshot.read(MEMBERS), "client_id"
        ),
        "member_id_blocks": reports.member_id_blocks(snapshot.read(MEMBERS)),
        "top_zip_codes": reports.top_zip_codes(snapshot.read(MEMBERS)),
        "file_error_rates": reports.file_error_rates(snapshot.read(AUDIT)),
    }


def sql(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Query the serving, quarantine and audit tables by name."""
    _open_existing_warehouse(spark, options).register_views(options.version)
    return {"result": spark.sql(options.statement)}


def changes(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Read the change feed of the serving table."""
    return {
        "changes": _open_existing_warehouse(spark, options).changes(
            MEMBERS, options.since_version, options.version
        )
    }


def gold(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Incrementally update a gold table of distinct member counts from unprocessed commits."""
    totals = MemberTotals(TableStore(spark, options.to), options.by)
    totals.catch_up(_open_existing_warehouse(spark, options))
    return {totals.table: totals.read()}


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the published copy of the serving table, partitioned by creation date."""
    members = _open_existing_warehouse(spark, options).read(MEMBERS)
    publishing.publish_members(
        TableStore(spark, options.to), members, options.by_client
    )


def pseudonymize(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Copy the serving table, replacing identifiers with salted hashes. The salt is read from ROSTERDOCK_SALT."""
    return {
        "pseudonymized_members": privacy.pseudonymize(
            _open_existing_warehouse(spark, options).read(MEMBERS), _get_salt()
        )
    }


def anonymize(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Copy the serving table without identifiers, and measure the re-identification risk of keeping more detail."""
    members = _open_existing_warehouse(spark, options).read(MEMBERS)
    return {
        "anonymized_members": privacy.anonymize(members),
        "reidentification_risk": privacy.reidentification_risk(members),
    }


def monitor(spark: SparkSession, options: argparse.Namespace) -> Results:
    """List data quality and freshness alerts, last week's delivery gaps, rejection reasons and failed runs."""
    warehouse = Warehouse(spark, options.warehouse)
    sources = read_configuration(spark, options.sources, schema.SOURCE_SCHEMA)
    snapshot = warehouse.snapshot()
    now = datetime.now(UTC)
    last_week = (now.date() - timedelta(days=7), now.date() - timedelta(days=1))
    return {
        "quality_alerts": monitoring.quality_alerts(snapshot.read(AUDIT), sources),
        "freshness_alerts": monitoring.freshness_alerts(
            snapshot.read(AUDIT), sources, now
        ),
        "delivery_gaps": monitoring.delivery_gaps(
            snapshot.read(AUDIT), sources, *last_week
        ),
        "quarantine_reasons": count_daily_rejections(snapshot.read(QUARANTINE)),
        "failed_runs": _get_failure_log(warehouse).read(),
    }


def history(spark: SparkSession, options: argparse.Namespace) -> Results:
    """List commits with their timestamp, user, run id and row counts per table."""
    return {"history": _open_existing_warehouse(spark, options).history()}


def inspect(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Validate landing files against their registered layouts without loading them."""
    chunks = read_chunks(spark, options.landing)
    config_tables = _read_sources_and_registry(spark, options)
    return {
        "schema_drift": layouts.schema_drift(chunks, *config_tables),
        "proposed_columns": layouts.infer_added_columns(chunks),
        "type_violations": layouts.type_violations(chunks, *config_tables),
        "ragged_lines": layouts.ragged_lines(chunks),
    }


def evolve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the columns registered for active clients to the serving table schema."""
    warehouse = Warehouse(spark, options.warehouse)
    _print_rejected_columns(
        migrations.reconcile_with_registry(
            warehouse, *_read_sources_and_registry(spark, options)
        )
    )


def replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair common errors in quarantined rows, and merge those that now pass validation."""
    repairs.replay_quarantine(
        _open_existing_warehouse(spark, options),
        settings=_with_client_rules(spark, options, STANDARD_LOAD),
    )


def deduplicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate an imported serving table, keeping one row per key."""
    repairs.repair_duplicate_keys(_open_existing_warehouse(spark, options))


def erase(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Delete the requested people and clients from the serving and quarantine tables, and report per-request impact."""
    requests = read_configuration(
        spark, options.requests, schema.ERASURE_REQUEST_SCHEMA
    )
    warehouse = _open_existing_warehouse(spark, options)
    impact = summarize_erasure_impact(warehouse.read(MEMBERS), requests)
    if not options.dry_run:
        erasure.erase_members(warehouse, requests)
    return {"requests": impact}


def purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a new warehouse from the current tables, without the earlier versions that still hold erased rows."""
    erasure.purge_warehouse(
        _open_existing_warehouse(spark, options), Warehouse(spark, options.to)
    )


def restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore the serving table to an earlier version as a new commit."""
    maintenance.restore_table(
        _open_existing_warehouse(spark, options), MEMBERS, options.to_version
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files created by repeated appends to a table."""
    for table in maintenance.compact_small_files(
        _open_existing_warehouse(spark, options), options.max_folders
    ):
        print(f"Compacted {table}.")


def plan(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run a predefined plan on a folder of Parquet tables."""
    return {options.name: catalog()[options.name](spark, options.data)}


COMMANDS: dict[
    Callable[[SparkSession, argparse.Namespace], Results | None], tuple[str, ...]
] = {
    adopt: ("--warehouse", "--members", "--audit", "--format"),
    ingest: (
        *LOAD_OPTIONS,
        "--checkpoint",
        "--files-per-batch",
        "--every",
        "--add-new-columns",
    ),
    batch: (*LOAD_OPTIONS, "--files-per-batch"),
    run: (
        *LOAD_OPTIONS[:3],
        "--sources",
        "--paths",
        "--registry",
        "--to",
        "--checkpoint",
        "--replay",
    ),
    tokenize: ("--warehouse", "--landing", "--vault"),
    release: (
        "--warehouse",
        "--policies",
        "--to",
        "--vault",
        "--previous-vault",
        "--dummies-of",
    ),
    report: ("--warehouse", "--version", "--out"),
    sql: ("statement", "--warehouse", "--version", "--out"),
    changes: ("--warehouse", "--since-version", "--version", "--out"),
    gold: ("--warehouse", "--to", "--by", "--out"),
    publish: ("--warehouse", "--to", "--by-client"),
    pseudonymize: ("--warehouse", "--out"),
    anonymize: ("--warehouse", "--out"),
    monitor: ("--warehouse", "--sources", "--out"),
    history: ("--warehouse", "--out"),
    inspect: ("--landing", "--sources", "--registry", "--out"),
    evolve: ("--warehouse", "--sources", "--registry"),
    replay: ("--warehouse", "--rules"),
    deduplicate: ("--warehouse",),
    erase: ("--warehouse", "--requests", "--dry-run", "--out"),
    purge: ("--warehouse", "--to"),
    restore: ("--warehouse", "--to-version"),
    compact: ("--warehouse", "--max-folders"),
    plan: ("name", "--data", "--out"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="rosterdock", description="Turn clients' CSV drops into a member roster."
    )
    parser.add_argument("--master", help="Spark master, for runs without spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    plan_parser = subparsers.choices[plan.__name__]
    plan_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    plan_parser.epilog = "\n".join(
        f"{name:34}{plan_fn.__doc__}" for name, plan_fn in catalog().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its results, or write them as Parquet if ``--out`` is set."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    for name, df in (options.command(spark, options) or {}).items():
        if options.out:
            df.write.parquet(f"{options.out}/{name}.parquet")
        else:
            print(name)
            df.show(MAX_DISPLAY_ROWS, truncate=80)

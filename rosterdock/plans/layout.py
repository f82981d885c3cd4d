"""Plans for partitioning, routing and schema migration of the serving table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterdock.functions.cleaning import zip_text
from rosterdock.jobs import migrations, publishing
from rosterdock.jobs.configured import Clients, run_configured
from rosterdock.jobs.load import LoadSettings
from rosterdock.operators.deliveries import get_latest_deliveries
from rosterdock.plans.inputs import (
    FIRST_RUN_AT,
    create_landing_folder,
    create_store,
    create_warehouse,
    read_roster_and_changes,
)
from rosterdock.schema import SERVING_COLUMNS
from rosterdock.session import new_scratch_path
from rosterdock.sources.csv_text import read_chunks
from rosterdock.sources.landing import write_landing_files
from rosterdock.sources.tables import read_table
from rosterdock.sources.warehouse import MEMBERS
from rosterdock.streaming.ingest import ingest_folder

PUBLISH_PERIOD = (date(2025, 12, 1), date(2025, 12, 7))
APPROVED_COLUMNS = {
    "middle_initial": "string",
    "dependents": "int",
    "coverage_start": "date",
}


def publish_partitioned(
    spark: SparkSession,
    data_dir: str,
    by_client: bool = False,
    period: tuple[date, date] = PUBLISH_PERIOD,
) -> DataFrame:
    """Write the roster partitioned by creation date and read back the rows within ``period``."""
    store = create_store(spark, "published")
    publishing.publish_members(
        store, read_table(spark, data_dir, "member_roster"), by_client
    )
    return publishing.read_published(store, *period)


def route_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each client's members to its configured destination and return row counts per partition."""
    sources_df = read_table(spark, data_dir, "feed_sources")
    store = create_store(spark, "destinations")
    publishing.route_members(
        store, read_table(spark, data_dir, "member_roster"), sources_df
    )
    return publishing.count_routed_members(store, sources_df)


def configured_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files using each client's configured path, schema, rules and destination, and return the routed rows."""
    config_tables = ("feed_sources", "source_paths", "schema_versions", "feed_rules")
    client_config = Clients(
        *[read_table(spark, data_dir, name) for name in config_tables]
    )
    deliveries_df = read_table(spark, data_dir, "landing_files")
    landing_dir = new_scratch_path(spark, "landing")
    destinations = create_store(spark, "destinations")
    write_landing_files(
        get_latest_deliveries(
            deliveries_df.join(
                read_table(spark, data_dir, "drop_folders"), "drop_id", "left"
            )
        ),
        landing_dir,
    )
    run_configured(
        create_warehouse(spark),
        landing_dir,
        new_scratch_path(spark, "checkpoint"),
        client_config,
        destinations,
    )
    return destinations.read(publishing.ROUTED_TABLE).drop("ingestion_time")


def schema_evolution_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the early files, add three approved columns, merge the rest with the new schema, and return the table."""
    deliveries_df = get_latest_deliveries(read_table(spark, data_dir, "landing_files"))
    is_early = col("landed_at") < FIRST_RUN_AT
    warehouse = create_warehouse(spark)
    landing_dir = new_scratch_path(spark, "landing")
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    write_landing_files(deliveries_df.filter(is_early), landing_dir)
    ingest_folder(warehouse, landing_dir, checkpoint_dir)
    migrations.add_member_columns(warehouse, APPROVED_COLUMNS)
    write_landing_files(deliveries_df.filter(~is_early), landing_dir)
    ingest_folder(warehouse, landing_dir, checkpoint_dir)
    return warehouse.read(MEMBERS).drop("ingestion_time")


def registry_driven_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the schema registry's columns, stream the files with type enforcement, and return the serving table."""
    sources_df = read_table(spark, data_dir, "feed_sources")
    registry_df = read_table(spark, data_dir, "schema_versions")
    warehouse = create_warehouse(spark)
    migrations.reconcile_with_registry(warehouse, sources_df, registry_df)
    settings = LoadSettings(enforce_types=True)
    ingest_folder(
        warehouse,
        create_landing_folder(spark, data_dir),
        new_scratch_path(spark, "checkpoint"),
        settings,
    )
    return warehouse.read(MEMBERS).drop("ingestion_time")


def auto_evolving_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all columns inferred from the files without approval, stream the files, and return the serving table."""
    warehouse = create_warehouse(spark)
    landing_dir = create_landing_folder(spark, data_dir)
    migrations.add_inferred_columns(warehouse, read_chunks(spark, landing_dir))
    ingest_folder(warehouse, landing_dir, new_scratch_path(spark, "checkpoint"))
    return warehouse.read(MEMBERS).drop("ingestion_time")


def retype_zip_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate numeric ``zip5`` to a five-character string in the roster and its change feed, and return their union."""
    snapshot_df, changes_df = read_roster_and_changes(spark, data_dir)
    store = create_store(spark, "migration")
    store.import_tables(snapshot=snapshot_df, changes=changes_df)
    migrations.migrate_column_type(
        store, ["snapshot", "changes"], "zip5", zip_text, interim_name="zip5_text"
    )
    migrated_snapshot_df = store.read("snapshot").selectExpr(
        "0L AS commit_version", "'snapshot' AS change_type", *SERVING_COLUMNS
    )
    return migrated_snapshot_df.union(
        store.read("changes").select(*migrated_snapshot_df.columns)
    )

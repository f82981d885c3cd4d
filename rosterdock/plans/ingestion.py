"""End-to-end plans for streaming and batch ingestion, including failure recovery scenarios."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, zeroifnull

from rosterdock.jobs import gates
from rosterdock.jobs.batch import run_batch
from rosterdock.jobs.failures import FailureLog
from rosterdock.jobs.load import LoadSettings, run_load
from rosterdock.operators.deliveries import get_latest_deliveries
from rosterdock.operators.reports import build_combined_report
from rosterdock.plans.inputs import (
    FIRST_RUN_AT,
    create_landing_folder,
    create_warehouse,
)
from rosterdock.schema import ADDITION_CHANGE_TYPES, RECORD_COLUMNS
from rosterdock.session import new_scratch_path
from rosterdock.sources.landing import write_landing_files
from rosterdock.sources.store import new_run_id
from rosterdock.sources.tables import read_table, stream_table
from rosterdock.sources.warehouse import AUDIT, MEMBERS, QUARANTINE
from rosterdock.streaming.drills import crashing
from rosterdock.streaming.ingest import ingest_folder, ingest_rows


def _stage_landing_runs(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield the same landing folder three times: with the early deliveries, with all deliveries, then unchanged."""
    deliveries_df = read_table(spark, data_dir, "landing_files")
    landing_dir = new_scratch_path(spark, "landing")
    is_early = col("landed_at") < FIRST_RUN_AT
    for arrival_filter in (is_early, ~is_early):
        write_landing_files(
            get_latest_deliveries(deliveries_df.filter(arrival_filter)), landing_dir
        )
        yield landing_dir
    yield landing_dir


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into empty serving, quarantine and audit tables, and return the serving table."""
    warehouse = create_warehouse(spark)
    ingest_folder(
        warehouse,
        create_landing_folder(spark, data_dir),
        new_scratch_path(spark, "checkpoint"),
    )
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job three times with the same checkpoint as files arrive, and return the serving table."""
    warehouse = create_warehouse(spark)
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    for landing_dir in _stage_landing_runs(spark, data_dir):
        ingest_folder(warehouse, landing_dir, checkpoint_dir)
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def stream_ingest_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the streaming job mid-batch, restart it, and return the audit rows with per-file quarantine counts."""
    warehouse = create_warehouse(spark)
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    landing_dir = create_landing_folder(spark, data_dir)
    with crashing(warehouse) as failing_warehouse:
        ingest_folder(failing_warehouse, landing_dir, checkpoint_dir)
    ingest_folder(warehouse, landing_dir, checkpoint_dir)
    quarantine_counts_df = (
        warehouse.read(QUARANTINE)
        .groupBy("file_name")
        .agg(count("*").alias("quarantined_count"))
    )
    audit_df = warehouse.read(AUDIT).select(
        "file_name", "client_id", "total_rows", "valid_count", "invalid_count"
    )
    return audit_df.join(quarantine_counts_df, "file_name", "left").fillna(
        {"quarantined_count": 0}
    )


def redelivery_after_checkpoint_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed twice with separate checkpoints, and count table rows and second-run changes per client."""
    warehouse = create_warehouse(spark)
    feed_df = stream_table(spark, data_dir, "member_feed")
    ingest_rows(warehouse, feed_df, new_scratch_path(spark, "checkpoint"))
    first_run_version = warehouse.latest_version()
    ingest_rows(warehouse, feed_df, new_scratch_path(spark, "checkpoint"))
    changes_df = warehouse.changes(MEMBERS, first_run_version + 1).filter(
        col("change_type").isin(*ADDITION_CHANGE_TYPES)
    )
    metric_dfs = {
        "serving_rows": warehouse.read(MEMBERS).selectExpr(
            "client_id", "1L AS serving_rows"
        ),
        "changed_rows": changes_df.selectExpr("client_id", "1L AS changed_rows"),
        "audited_rows": warehouse.read(AUDIT).selectExpr(
            "client_id", "total_rows AS audited_rows"
        ),
        "quarantined_rows": warehouse.read(QUARANTINE).selectExpr(
            "client_id", "1L AS quarantined_rows"
        ),
    }
    combined_df, *remaining_dfs = metric_dfs.values()
    for metric_df in remaining_dfs:
        combined_df = combined_df.unionByName(metric_df, allowMissingColumns=True)
    return combined_df.groupBy("client_id").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in metric_dfs]
    )


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files not yet recorded in the audit table into the roster, and return the serving table."""
    warehouse = create_warehouse(spark)
    warehouse.import_tables(
        members=read_table(spark, data_dir, "member_roster"),
        audit=read_table(spark, data_dir, "ingest_audit"),
    )
    run_batch(warehouse, create_landing_folder(spark, data_dir))
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def batch_ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job three times as files arrive or are overwritten, and return each run's audit rows."""
    warehouse, run_ids = create_warehouse(spark), []
    for landing_dir in _stage_landing_runs(spark, data_dir):
        run_ids.append(new_run_id())
        run_batch(warehouse, landing_dir, run_id=run_ids[-1])
    run_no = array_position(lit(run_ids), col("run_id")).cast("int").alias("run_no")
    count_columns = ["total_rows", "valid_count", "invalid_count"]
    return warehouse.read(AUDIT).select(
        run_no, "file_name", "client_id", "checksum", *count_columns
    )


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into empty tables, register them as SQL views, and run the three reports on them."""
    warehouse = create_warehouse(spark)
    run_load(warehouse, read_table(spark, data_dir, "member_feed"))
    warehouse.register_views()
    return build_combined_report(spark.table(MEMBERS), spark.table(AUDIT))


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job once with each strict quality gate, and return the failure log."""
    deliveries_df = read_table(spark, data_dir, "landing_files")
    sources_df = read_table(spark, data_dir, "feed_sources")
    landing_dir = create_landing_folder(spark, data_dir)
    failure_log = FailureLog(spark, new_scratch_path(spark, "failures"))
    gates_by_job = {
        "ingest verified files": lambda _: gates.require_matching_checksums(
            get_latest_deliveries(deliveries_df)
        ),
        "ingest active clients": lambda raw_df: gates.require_active_clients(
            raw_df, sources_df
        ),
        "ingest with strict birth dates": gates.require_parsable_dobs,
    }
    for job_name, gate in gates_by_job.items():
        warehouse = create_warehouse(spark)
        checkpoint_dir = new_scratch_path(spark, "checkpoint")
        with suppress(gates.DeliveryRejectedError), failure_log.watching(
            job_name
        ) as run_id:
            ingest_folder(
                warehouse,
                landing_dir,
                checkpoint_dir,
                LoadSettings(gates=[gate]),
                run_id=run_id,
            )
    return failure_log.read()

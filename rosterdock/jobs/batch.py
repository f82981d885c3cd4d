"""Incremental batch load. It needs no checkpoint and, unlike the streaming job, detects modified files."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import batched

from pyspark.sql.functions import lit

from rosterdock.jobs.load import LoadSettings, get_extra_columns, load_batch
from rosterdock.operators.deliveries import find_unprocessed_files
from rosterdock.operators.validation import LENIENT_CHECKS
from rosterdock.sources.csv_text import read_lines, read_rows
from rosterdock.sources.files import limit_listing_parallelism, pack_small_files
from rosterdock.sources.landing import (
    build_file_manifest,
    run_with_sanitized_file_names,
)
from rosterdock.sources.store import new_run_id
from rosterdock.sources.tables import scratch_tables
from rosterdock.sources.warehouse import AUDIT, Warehouse

# Batch runs accept members without a parsable birth date and discard rejected rows.
BATCH_LOAD = LoadSettings(checks=LENIENT_CHECKS, keep_rejected=False)


def run_batch(
    warehouse: Warehouse,
    landing: str,
    settings: LoadSettings = BATCH_LOAD,
    run_id: str | None = None,
    files_per_batch: int | None = None,
) -> int | None:
    """Load the files under the landing folder whose name and checksum are not yet in the audit table.

    Only those files are parsed. ``files_per_batch`` limits the files per commit; the resulting serving table is the
    same as for a single batch. Returns the last committed version, or ``None`` if no new file contained any rows.
    """
    spark = warehouse.spark
    started_at = datetime.now(UTC)
    initial_version = warehouse.latest_version()
    run_id, settings = run_id or new_run_id(), (
        settings.by_arrival() if files_per_batch else settings
    )

    def load_new_files() -> None:
        with limit_listing_parallelism(spark), pack_small_files(spark), scratch_tables(
            spark
        ) as materialize_temp:
            # Materialize so the audit table records the checksums that were compared, even if a file changes mid-run.
            new_files = materialize_temp(
                find_unprocessed_files(
                    build_file_manifest(spark, landing), warehouse.read(AUDIT)
                )
            )
            paths = new_files.select("stored_path").toArrow()["stored_path"].to_pylist()
            for batch_paths in batched(paths, files_per_batch or len(paths) or 1):
                raw_df = read_rows(
                    read_lines(spark, batch_paths),
                    get_extra_columns(warehouse, settings),
                )
                if not raw_df.isEmpty():
                    with warehouse.transaction("batch load", run_id) as transaction:
                        load_batch(
                            transaction,
                            raw_df.withColumn("landed_at", lit(started_at)),
                            settings,
                            new_files,
                        )

    run_with_sanitized_file_names(spark, landing, load_new_files)
    return (
        latest_version
        if (latest_version := warehouse.latest_version()) > initial_version
        else None
    )

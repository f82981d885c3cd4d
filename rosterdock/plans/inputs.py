"""Input readers and setup helpers shared across plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterdock.functions.times import utc_midnight
from rosterdock.operators.deliveries import get_latest_deliveries
from rosterdock.operators.validation import filter_accepted, validate
from rosterdock.session import new_scratch_path
from rosterdock.sources.landing import write_landing_files
from rosterdock.sources.store import TableStore
from rosterdock.sources.tables import read_table
from rosterdock.sources.warehouse import Warehouse

# Cutoff for plans that load in two stages: deliveries that landed before this timestamp are loaded first.
FIRST_RUN_AT = utc_midnight(date(2026, 3, 12))


def read_accepted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized ``member_feed`` rows that pass the standard checks, with lineage columns."""
    return filter_accepted(validate(read_table(spark, data_dir, "member_feed")))


def read_roster_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the serving table snapshot and its subsequent change feed."""
    return read_table(spark, data_dir, "member_roster"), read_table(
        spark, data_dir, "roster_changes"
    )


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Create a landing folder with the latest delivery for each file name in ``landing_files``."""
    landing_dir = new_scratch_path(spark, "landing")
    write_landing_files(
        get_latest_deliveries(read_table(spark, data_dir, "landing_files")), landing_dir
    )
    return landing_dir


def create_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty table store in a new scratch directory."""
    return TableStore(spark, new_scratch_path(spark, label))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with empty serving, quarantine and audit tables in a new scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_roster_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with its serving table seeded from ``member_roster``."""
    warehouse = create_warehouse(spark)
    warehouse.import_tables(members=read_table(spark, data_dir, "member_roster"))
    return warehouse

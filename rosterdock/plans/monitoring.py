"""Alerts and reports on the audit and quarantine tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterdock.functions.times import utc_midnight
from rosterdock.operators import audit, monitoring, quarantine
from rosterdock.plans.inputs import read_roster_and_changes
from rosterdock.sources.tables import materialize, read_table

FRESHNESS_CHECK_AT = utc_midnight(date(2026, 3, 1))
DELIVERY_PERIOD = (date(2026, 1, 1), date(2026, 2, 28))
QUARANTINE_RETENTION_CUTOFF = utc_midnight(date(2026, 2, 15))


def _read_audit_and_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ingest_audit"), read_table(
        spark, data_dir, "feed_sources"
    )


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for every file whose error rate exceeds its client's threshold."""
    return materialize(
        monitoring.quality_alerts(*_read_audit_and_sources(spark, data_dir)),
        "quality-alerts",
    )


def freshness_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = FRESHNESS_CHECK_AT
) -> DataFrame:
    """Write an alert for every active client that exceeds its freshness threshold at ``as_of``."""
    return materialize(
        monitoring.freshness_alerts(*_read_audit_and_sources(spark, data_dir), as_of),
        "freshness-alerts",
    )


def delivery_gaps(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = DELIVERY_PERIOD
) -> DataFrame:
    """Find the days in ``period`` on which an active client missed one or both of its daily files."""
    return monitoring.delivery_gaps(*_read_audit_and_sources(spark, data_dir), *period)


def error_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five errors of each file, for reporting to its sender."""
    return quarantine.error_sample(read_table(spark, data_dir, "quarantine_log"))


def quarantine_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by day, client and reason."""
    return quarantine.count_daily_rejections(
        read_table(spark, data_dir, "quarantine_log")
    )


def audit_reconciliation(
    spark: SparkSession, data_dir: str, since: datetime = QUARANTINE_RETENTION_CUTOFF
) -> DataFrame:
    """Reconcile the audit and quarantine tables to detect lost writes and duplicate batches."""
    audit_df = read_table(spark, data_dir, "ingest_audit")
    quarantine_df = read_table(spark, data_dir, "quarantine_log")
    return audit.reconcile(audit_df, quarantine_df, since)


def unresolved_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose latest record was rejected and who have not been loaded since."""
    quarantine_df = read_table(spark, data_dir, "quarantine_log")
    return quarantine.find_unresolved_members(
        quarantine_df, *read_roster_and_changes(spark, data_dir)
    )

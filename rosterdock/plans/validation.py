"""Plans that clean, validate and profile the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterdock.jobs import screening
from rosterdock.jobs.load import append_audit, append_quarantine
from rosterdock.operators import client_rules, deliveries, profiling, validation
from rosterdock.plans.inputs import create_store, create_warehouse
from rosterdock.schema import MEMBER_FIELDS
from rosterdock.sources.tables import read_table
from rosterdock.sources.warehouse import AUDIT, QUARANTINE


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_feed")


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name, client, creation date and row count for each source path."""
    return profiling.summarize_file_lineage(_read_feed(spark, data_dir))


def standardize_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the member ID, birth date, gender, phone and zip code of every row."""
    return validation.standardize(_read_feed(spark, data_dir)).select(
        *MEMBER_FIELDS, "file_path"
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rows that fail validation to a quarantine table, and return them with their failure reasons."""
    warehouse = create_warehouse(spark)
    with warehouse.transaction("quarantine") as transaction:
        append_quarantine(transaction, validation.validate(_read_feed(spark, data_dir)))
    return warehouse.read(QUARANTINE).select(
        *MEMBER_FIELDS, "file_path", "quarantine_reason"
    )


def valid_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, valid, deduplicated rows to merge, with their source file's lineage and row count."""
    return validation.get_valid_members(_read_feed(spark, data_dir))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each file's total, valid and invalid row counts to an audit table, and return them."""
    warehouse = create_warehouse(spark)
    with warehouse.transaction("audit") as transaction:
        append_audit(transaction, validation.validate(_read_feed(spark, data_dir)))
    return warehouse.read(AUDIT).drop(
        "checksum", "ingestion_time", "run_id", "run_user"
    )


def strict_dob_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file would load under strict birth date parsing."""
    return profiling.check_strict_dob_parsing(_read_feed(spark, data_dir))


def misnamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that violate the naming convention, with their inferred client and date."""
    return profiling.find_misnamed_files(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "feed_sources")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that duplicate the rows of an earlier file, with the path of the original."""
    return deliveries.resent_files(_read_feed(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and distinct counts and maximum length of every raw field, per client."""
    return profiling.profile_fields(_read_feed(spark, data_dir))


def birth_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's birth date formats, with counts of ambiguous and implausible dates."""
    return profiling.profile_birth_dates(_read_feed(spark, data_dir))


def rule_driven_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into passed and failed tables by each client's validation rules, and return the failed rows."""
    store = create_store(spark, "rule-checks")
    screening.split_by_client_rules(
        store, _read_feed(spark, data_dir), read_table(spark, data_dir, "feed_rules")
    )
    return store.read(screening.FAILED_TABLE).select(
        "file_path", "member_id", "failed_rules"
    )


def rule_driven_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each client's configured transformations to its raw rows."""
    transformed = client_rules.apply_transforms(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "feed_rules")
    )
    return transformed.select(*MEMBER_FIELDS, "file_path")

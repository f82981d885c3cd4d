"""Column names, table schemas and constants shared across the library."""

from datetime import date

MEMBER_FIELDS = (
    "member_id",
    "first_name",
    "last_name",
    "dob",
    "gender",
    "phone",
    "email",
    "zip5",
    "plan_id",
)
MEMBER_KEY = ("member_id", "first_name", "last_name")
LINEAGE_COLUMNS = ("file_name", "client_id", "creation_date")
RECORD_COLUMNS = (*MEMBER_FIELDS, *LINEAGE_COLUMNS)
SERVING_COLUMNS = (*RECORD_COLUMNS, "ingestion_time")
# Column names reserved for internal use during a load. They cannot be added to the serving table.
WORKING_COLUMNS = (
    *(
        "file_path",
        "landed_at",
        "raw",
        "is_accepted",
        "quarantine_reason",
        "failed_rules",
        "erased_at",
    ),
    *(
        "raw_added",
        "breaks_type",
        "is_astray",
        "sent",
        "change_type",
        "commit_version",
        "commit_time",
    ),
)

# Sentinel ID that clients send for members with no ID yet; many different people share it.
PLACEHOLDER_ID = 999999
# Sentinel date that clients send when the birth date is unknown.
PLACEHOLDER_DOB = date(1900, 1, 1)

# Change types in a change feed.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"
ADDITION_CHANGE_TYPES = (INSERT, POSTIMAGE)
REMOVAL_CHANGE_TYPES = (DELETE, PREIMAGE)

RAW_SCHEMA = ", ".join(f"{field} string" for field in MEMBER_FIELDS)
RECORD_SCHEMA = (
    "member_id bigint, first_name string, last_name string, dob date, gender string, phone string, email string, "
    "zip5 int, plan_id string, file_name string, client_id string, creation_date date"
)
SERVING_SCHEMA = f"{RECORD_SCHEMA}, ingestion_time timestamp"
QUARANTINE_SCHEMA = (
    f"{RECORD_SCHEMA}, file_path string, quarantine_reason array<string>, raw struct<{RAW_SCHEMA}>, "
    "raw_added array<struct<name string, value string>>, ingestion_time timestamp, run_id string"
)
AUDIT_SCHEMA = (
    "file_path string, file_name string, client_id string, checksum string, total_rows bigint, valid_count bigint, "
    "invalid_count bigint, quarantined_count bigint, duplicate_count bigint, ingestion_time timestamp, "
    "run_id string, run_user string"
)

# Schemas of the job configuration tables.
SOURCE_SCHEMA = (
    "client_id string, is_active boolean, schema_id bigint, max_error_pct int, max_delay_hours int, "
    "target_table string, partition_key string"
)
RULE_SCHEMA = "rule_id bigint, client_id string, field_name string, rule_kind string, rule_arg string, is_enabled boolean"
REGISTRY_SCHEMA = (
    "schema_id bigint, layout_name string, version_no int, "
    "field_list array<struct<field_name string, field_type string>>"
)
ERASURE_REQUEST_SCHEMA = (
    "request_id bigint, member_id bigint, client_id string, requested_at timestamp"
)
SOURCE_PATH_SCHEMA = "client_id string, source_path string"
POLICY_SCHEMA = "role_name string, field_name string, treatment string"

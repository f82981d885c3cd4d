"""DuckDB reference queries for the tables written by the streaming and batch jobs."""

from rosterdock.plans.inputs_sql import (
    ACCEPTED_FEED,
    VALIDATED_FEED,
    IS_EARLY,
    LATEST_DELIVERIES,
    PASSES_BATCH_CHECKS,
    RECORD,
    accepted_rows_sql,
    validated_rows_sql,
    file_counts_sql,
    landed_rows_sql,
    latest_deliveries_sql,
    merged,
    deduplicate_sql,
)
from rosterdock.plans.landing_sql import UNPROCESSED_FILES
from rosterdock.plans.reports_sql import ERROR_RATE, top_zips_sql

_EARLY_DELIVERIES = latest_deliveries_sql(IS_EARLY)
_NEW_DELIVERIES = f"(SELECT * FROM {LATEST_DELIVERIES} ANTI JOIN {_EARLY_DELIVERIES} USING (file_name))"
_NEW_OR_MODIFIED_DELIVERIES = f"(SELECT * FROM {LATEST_DELIVERIES} ANTI JOIN {_EARLY_DELIVERIES} USING (file_name, csv_text))"
_UNPROCESSED_DELIVERIES = f"(SELECT * FROM {LATEST_DELIVERIES} SEMI JOIN ({UNPROCESSED_FILES}) USING (file_name))"


def _stream_batch_sql(deliveries: str) -> str:
    return deduplicate_sql(accepted_rows_sql(landed_rows_sql(deliveries)))


def _batch_audit_sql(run_no: int, deliveries: str) -> str:
    return f"""
    SELECT {run_no} AS run_no, file_name, client_id, md5(csv_text) AS checksum, total_rows, valid_count, invalid_count
    FROM {file_counts_sql(validated_rows_sql(landed_rows_sql(deliveries)), PASSES_BATCH_CHECKS)} JOIN {deliveries} USING (file_name)
    """


STREAM_INGEST = f"SELECT {RECORD} FROM {_stream_batch_sql(LATEST_DELIVERIES)}"

STREAM_INGEST_RESTART = f"SELECT * FROM {merged(_stream_batch_sql(_EARLY_DELIVERIES), _stream_batch_sql(_NEW_DELIVERIES))}"

STREAM_INGEST_RETRY = f"SELECT * EXCLUDE (file_path) FROM {file_counts_sql(validated_rows_sql(landed_rows_sql(LATEST_DELIVERIES)))}"

REDELIVERY_AFTER_CHECKPOINT_LOSS = f"""
SELECT client_id, coalesce(serving_rows, 0) AS serving_rows, CAST(0 AS BIGINT) AS changed_rows,
       audited_rows, quarantined_rows
FROM (SELECT client_id, 2 * count(*) AS audited_rows,
             2 * count(*) FILTER (len(quarantine_reason) > 0) AS quarantined_rows
      FROM {VALIDATED_FEED} GROUP BY client_id)
LEFT JOIN (SELECT client_id, count(*) AS serving_rows FROM {deduplicate_sql(ACCEPTED_FEED)} GROUP BY 1) USING (client_id)
"""

_BATCH_ROWS = f"(SELECT * FROM {validated_rows_sql(landed_rows_sql(_UNPROCESSED_DELIVERIES))} WHERE {PASSES_BATCH_CHECKS})"

BATCH_INGEST = f"SELECT * FROM {merged('member_roster', deduplicate_sql(_BATCH_ROWS))}"

BATCH_INGEST_RERUN = f"{_batch_audit_sql(1, _EARLY_DELIVERIES)} UNION ALL {_batch_audit_sql(2, _NEW_OR_MODIFIED_DELIVERIES)}"

INGEST_AND_REPORT = f"""
WITH serving AS MATERIALIZED (SELECT * FROM {deduplicate_sql(ACCEPTED_FEED)})
SELECT 'members_by_client' AS report, client_id AS item, CAST(count(DISTINCT member_id) AS DOUBLE) AS figure
FROM serving GROUP BY client_id
UNION ALL SELECT 'top_zip_codes', CAST(zip5 AS VARCHAR), total_members FROM ({top_zips_sql("serving")})
UNION ALL SELECT 'file_error_rates', file_name, {ERROR_RATE} FROM {file_counts_sql(VALIDATED_FEED)}
"""

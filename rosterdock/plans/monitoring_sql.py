"""DuckDB reference SQL for the expected results of the monitoring plans."""

from rosterdock.plans.inputs_sql import CLIENT, FILE_NAME, nulls_first, utc_day

QUALITY_ALERTS = """
SELECT client_id, file_name, total_rows, invalid_count, coalesce(max_error_pct, 5) AS limit_pct,
       100 * CAST(invalid_count AS DOUBLE) / total_rows AS error_pct
FROM (SELECT * FROM ingest_audit QUALIFY row_number() OVER (
          PARTITION BY client_id, file_name ORDER BY ingestion_time DESC, total_rows DESC, invalid_count DESC) = 1)
LEFT JOIN feed_sources USING (client_id)
WHERE total_rows > 0 AND 100 * CAST(invalid_count AS HUGEINT) > limit_pct * CAST(total_rows AS HUGEINT)
"""

FRESHNESS_ALERTS = """
SELECT s.client_id, max(a.ingestion_time) AS last_ingestion_time, coalesce(s.max_delay_hours, 24) AS allowed_hours
FROM feed_sources s
LEFT JOIN ingest_audit a ON a.client_id = s.client_id AND a.ingestion_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
WHERE s.is_active
GROUP BY s.client_id, s.max_delay_hours
HAVING last_ingestion_time IS NULL
    OR epoch_us(TIMESTAMP '2026-03-01') - epoch_us(last_ingestion_time) > allowed_hours * 3600000000
"""

DELIVERY_GAPS = """
SELECT d.client_id, d.file_date,
       count(*) FILTER (a.file_name = d.stem || '_1.csv') > 0 AS has_first,
       count(*) FILTER (a.file_name = d.stem || '_2.csv') > 0 AS has_second,
       count(DISTINCT a.file_name) FILTER (a.file_name NOT IN (d.stem || '_1.csv', d.stem || '_2.csv')) AS other_files
FROM (SELECT *, client_id || '_' || file_date AS stem
      FROM (SELECT client_id, DATE '2026-01-01' + CAST(unnest(range(59)) AS INTEGER) AS file_date
            FROM feed_sources WHERE is_active)) d
LEFT JOIN ingest_audit a ON a.client_id = d.client_id AND left(a.file_name, length(a.client_id) + 11) = d.stem
GROUP BY d.client_id, d.file_date
HAVING NOT (has_first AND has_second)
"""

ERROR_SAMPLE = f"""
SELECT file_path,
       CAST(row_number() OVER (PARTITION BY file_path
           ORDER BY {nulls_first("ingestion_time, member_id, dob, plan_id, reasons")}) AS INTEGER) AS sample_no,
       ingestion_time, member_id, dob, plan_id, reasons, count(*) OVER (PARTITION BY file_path) AS file_errors
FROM (SELECT *, coalesce(array_to_string(quarantine_reason, '; '), '') AS reasons FROM quarantine_log)
QUALIFY sample_no <= 5
"""

QUARANTINE_REASONS_DAILY = f"""
SELECT {utc_day("ingestion_time")} AS report_date, {CLIENT} AS client_id, reason, count(*) AS rejected_rows,
       count(*) FILTER (len(list_distinct(quarantine_reason)) = 1) AS sole_reason_rows,
       count(DISTINCT file_path) AS file_count
FROM (SELECT *, unnest(list_distinct(quarantine_reason)) AS reason FROM quarantine_log)
GROUP BY ALL
"""

AUDIT_RECONCILIATION = f"""
SELECT file_name, count(invalid_count) AS audit_entries,
       CAST(coalesce(sum(invalid_count), 0) AS BIGINT) AS logged_invalid,
       count(*) - count(invalid_count) AS quarantined_rows,
       CASE WHEN audit_entries = 0 THEN 'no_audit' WHEN quarantined_rows = logged_invalid THEN 'balanced'
            WHEN quarantined_rows = 0 THEN 'no_quarantine' WHEN quarantined_rows > logged_invalid THEN 'surplus'
            ELSE 'shortfall' END AS status
FROM (SELECT file_name, invalid_count, ingestion_time FROM ingest_audit WHERE checksum IS NULL
      UNION ALL SELECT {FILE_NAME}, NULL, ingestion_time FROM quarantine_log)
WHERE ingestion_time >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
GROUP BY file_name
"""

UNRESOLVED_QUARANTINE = """
SELECT member_id, rejected_rows, last_rejected_at, last_loaded_at
FROM (SELECT member_id, count(*) AS rejected_rows, max(ingestion_time) AS last_rejected_at
      FROM quarantine_log WHERE member_id IS NOT NULL GROUP BY member_id)
LEFT JOIN (SELECT member_id, max(ingestion_time) AS last_loaded_at
           FROM (SELECT member_id, ingestion_time FROM member_roster
                 UNION ALL SELECT member_id, ingestion_time FROM roster_changes
                           WHERE change_type IN ('insert', 'update_postimage'))
           GROUP BY member_id) USING (member_id)
WHERE last_loaded_at IS NULL OR last_loaded_at < last_rejected_at
"""

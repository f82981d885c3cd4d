"""DuckDB reference queries that define the expected output tables of the streaming plans."""

from rosterdock.plans.history_sql import memberships_sql
from rosterdock.plans.inputs_sql import (
    ACCEPTED_FEED,
    BATCH_SORT_ORDER,
    VALIDATED_FEED,
    merged,
    deduplicate_sql,
    version_rows_sql,
)
from rosterdock.plans.reports_sql import top_zips_sql

STREAM_UPSERT_LATE_FILES = f"""
SELECT * FROM {merged("member_roster", deduplicate_sql(ACCEPTED_FEED, order=f"landed_at, {BATCH_SORT_ORDER}"))}
"""

STREAM_REPLICA = f"SELECT * FROM {version_rows_sql('(SELECT max(commit_version) FROM roster_changes)')}"

STREAM_GOLD_TOP_ZIPS = top_zips_sql(memberships_sql("zip5"))

STREAM_QUALITY_WINDOWS = f"""
SELECT client_id, to_timestamp(floor(epoch(landed_at) / 14400) * 14400) AS window_start, count(*) AS total_rows,
       count(*) FILTER (len(quarantine_reason) > 0) AS rejected_rows, 20 * rejected_rows > total_rows AS alert
FROM {VALIDATED_FEED} GROUP BY 1, 2
"""

STREAM_SILENCE_GAPS = """
SELECT client_id, silent_from, silent_until
FROM (SELECT client_id, ingestion_time AS silent_from,
             lead(ingestion_time) OVER (PARTITION BY client_id ORDER BY ingestion_time) AS silent_until
      FROM (SELECT DISTINCT client_id, ingestion_time FROM ingest_audit))
JOIN feed_sources USING (client_id)
WHERE is_active
  AND epoch_us(coalesce(silent_until, (SELECT max(ingestion_time) FROM ingest_audit))) - epoch_us(silent_from)
      > coalesce(max_delay_hours, 24) * 3600000000
"""

STREAM_DELIVERY_PAIRS = f"""
SELECT client_id, creation_date,
       min(landed_at) FILTER (ends_with(file_name, '_1.csv')) AS first_landed_at,
       min(landed_at) FILTER (ends_with(file_name, '_2.csv')) AS second_landed_at,
       CASE WHEN first_landed_at > second_landed_at THEN first_landed_at
            WHEN first_landed_at <= second_landed_at THEN second_landed_at END AS complete_at,
       count(*) AS total_rows
FROM {VALIDATED_FEED}
WHERE file_name IN (client_id || '_' || creation_date || '_1.csv', client_id || '_' || creation_date || '_2.csv')
GROUP BY client_id, creation_date
"""

"""DuckDB reference SQL for the expected results of the merge plans."""

from rosterdock.plans.inputs_sql import (
    ACCEPTED_FEED,
    BATCH_SORT_ORDER,
    FIELDS,
    KEY,
    NAME_DATE,
    RECORD,
    UPDATABLE_COLUMNS,
    accepted_rows_sql,
    validated_rows_sql,
    format_columns,
    iso_date,
    merged,
    nulls_first,
    deduplicate_sql,
    same,
)
from rosterdock.plans.privacy_sql import is_covered
from rosterdock.plans.validation_sql import (
    RULE_DRIVEN_TRANSFORMS,
    numbered_rows_sql,
    rule_failures_sql,
)

MERGE_MEMBERS = (
    f"SELECT * FROM {merged('member_roster', deduplicate_sql(ACCEPTED_FEED))}"
)

COMPACT_SERVING_TABLE = MERGE_MEMBERS

MERGE_TO_GOLD = f"SELECT plan_id, count(DISTINCT member_id) AS total_members FROM ({MERGE_MEMBERS}) GROUP BY plan_id"

CONFIGURED_FEED_LOAD = f"""
WITH transformed AS MATERIALIZED {numbered_rows_sql(f"({RULE_DRIVEN_TRANSFORMS})")},
     passing AS (SELECT * FROM transformed ANTI JOIN {rule_failures_sql("transformed")} USING (line)),
     storable AS (SELECT * FROM {accepted_rows_sql("passing")} a WHERE NOT {is_covered("a")})
SELECT {RECORD} FROM {deduplicate_sql("storable")}
"""


def _weekly_batch_sql(week_number: int) -> str:
    return deduplicate_sql(f"(SELECT * FROM feed WHERE week = {week_number})")


MERGE_TIME_TRAVEL = f"""
WITH feed AS MATERIALIZED (
         SELECT *, CASE WHEN landed_at < TIMESTAMPTZ '2026-03-08 00:00:00+00' THEN 1
                        WHEN landed_at < TIMESTAMPTZ '2026-03-15 00:00:00+00' THEN 2
                        WHEN landed_at < TIMESTAMPTZ '2026-03-22 00:00:00+00' THEN 3 ELSE 4 END AS week
         FROM {ACCEPTED_FEED}),
     v1 AS (SELECT {RECORD} FROM {_weekly_batch_sql(1)}),
     v2 AS {merged("v1", _weekly_batch_sql(2))},
     v3 AS {merged("v2", _weekly_batch_sql(3))},
     v4 AS {merged("v3", _weekly_batch_sql(4))}
SELECT 2 AS version_no, * FROM v2 UNION ALL SELECT 4, * FROM v4
"""

UPSERT_BY_MEMBER_ID = f"""
SELECT {RECORD} FROM {deduplicate_sql(ACCEPTED_FEED, key="member_id", order=f"{BATCH_SORT_ORDER}, first_name, last_name")}
"""

MERGE_CHANGE_FEED = f"""
WITH s AS (SELECT {RECORD} FROM member_roster), b AS MATERIALIZED (SELECT {RECORD} FROM {deduplicate_sql(ACCEPTED_FEED)})
SELECT 'insert' AS change_type, b.* FROM b ANTI JOIN s ON {same("s", "b")}
UNION ALL SELECT 'update_preimage', s.* FROM s JOIN b ON {same("s", "b")} AND b.creation_date > s.creation_date
UNION ALL SELECT 'update_postimage', s.* REPLACE ({format_columns("b.{0} AS {0}", UPDATABLE_COLUMNS)})
          FROM s JOIN b ON {same("s", "b")} AND b.creation_date > s.creation_date
"""

UNDO_MERGE = f"""
SELECT * REPLACE (CASE change_type WHEN 'update_preimage' THEN 'insert' ELSE 'delete' END AS change_type)
FROM ({MERGE_CHANGE_FEED})
"""

_REGULAR_ROWS = accepted_rows_sql(
    "(SELECT * FROM member_feed WHERE record_date IS NULL)"
)
_HISTORIC_ROWS = accepted_rows_sql(
    "(SELECT * FROM member_feed WHERE record_date IS NOT NULL)",
    f"coalesce({iso_date('record_date')}, {NAME_DATE})",
)

BACKFILL_HISTORY = f"""
WITH current_members AS {merged("member_roster", deduplicate_sql(_REGULAR_ROWS))}
SELECT * FROM {merged("current_members", deduplicate_sql(_HISTORIC_ROWS))}
"""

_REPAIRED_ROWS = rf"""(
    SELECT * REPLACE (regexp_replace(member_id, '\.0$', '') AS member_id, trim(dob, ' ') AS dob,
                      upper(trim(plan_id, ' ')) AS plan_id)
    FROM (SELECT unnest(sent), file_path, quarantine_reason AS former_reason
          FROM {validated_rows_sql(f"(SELECT *, struct_pack({FIELDS}) AS sent FROM member_feed)")}
          WHERE len(quarantine_reason) > 0))"""

QUARANTINE_REPLAY = f"SELECT {FIELDS}, file_path, former_reason FROM {accepted_rows_sql(_REPAIRED_ROWS)}"

_DEDUPLICATED_ROSTER = deduplicate_sql(
    f"(SELECT *, count(*) OVER (PARTITION BY {KEY}) AS stored_rows FROM member_roster)",
    order=f"{BATCH_SORT_ORDER}, client_id, ingestion_time",
    refreshed=f"{UPDATABLE_COLUMNS}, ingestion_time",
)

REPAIR_REPEATED_KEYS = f"SELECT * FROM {_DEDUPLICATED_ROSTER}"

MERGE_OUTCOMES = f"""
SELECT file_path, count(*) FILTER (known IS NULL) AS new_rows, count(*) FILTER (creation_date > known) AS newer_rows,
       count(*) FILTER (creation_date = known) AS same_day_rows, count(*) FILTER (creation_date < known) AS late_rows
FROM (SELECT f.file_path, f.creation_date, greatest(f.earlier, r.stored) AS known
      FROM (SELECT *, max(creation_date) OVER (
                PARTITION BY {KEY} ORDER BY landed_at, {nulls_first(BATCH_SORT_ORDER)}, file_path
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
            FROM {ACCEPTED_FEED}) f
      LEFT JOIN (SELECT {KEY}, max(creation_date) AS stored FROM member_roster GROUP BY ALL) r ON {same("f", "r")})
GROUP BY file_path
"""

MERGE_KEY_CONFLICTS = f"""
SELECT {KEY}, creation_date, count(DISTINCT row(phone, email, zip5, plan_id)) AS variants, count(*) AS source_rows,
       count(DISTINCT file_path) AS file_count, count(DISTINCT client_id) AS client_count
FROM {ACCEPTED_FEED} GROUP BY ALL HAVING variants > 1
"""

FROZEN_FIELD_CONFLICTS = f"""
SELECT DISTINCT * FROM (
    SELECT {format_columns("r.{0}", KEY)}, unnest(['dob', 'gender', 'client_id']) AS field_name,
           unnest([CAST(r.dob AS VARCHAR), r.gender, r.client_id]) AS stored_value,
           unnest([CAST(f.dob AS VARCHAR), f.gender, f.client_id]) AS sent_value
    FROM (SELECT * FROM {ACCEPTED_FEED}
          QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {format_columns("{0} DESC NULLS LAST", BATCH_SORT_ORDER)}) = 1) f
    JOIN member_roster r ON {same("f", "r")})
WHERE stored_value IS DISTINCT FROM sent_value
"""

"""DuckDB reference SQL for the expected results of the partitioning, routing and migration plans."""

from rosterdock.plans.inputs_sql import (
    BATCH_SORT_ORDER,
    IS_EARLY,
    LATEST_DELIVERIES,
    RECORD,
    UPDATABLE_COLUMNS,
    SERVING,
    accepted_rows_sql,
    integer,
    iso_date,
    landed_rows_sql,
    merged,
    deduplicate_sql,
)

PUBLISH_PARTITIONED = "SELECT * FROM member_roster WHERE creation_date BETWEEN '2025-12-01' AND '2025-12-07'"

ROUTE_TO_TARGETS = """
SELECT coalesce(s.target_table, 'members_main') AS target_table,
       CASE WHEN s.partition_key = 'plan_id' THEN 'plan_id' ELSE 'creation_date' END AS partition_key,
       CASE WHEN s.partition_key = 'plan_id' THEN plan_id ELSE CAST(creation_date AS VARCHAR) END AS partition_value,
       count(*) AS stored_rows, count(DISTINCT member_id) AS total_members
FROM member_roster LEFT JOIN feed_sources s USING (client_id)
GROUP BY 1, 2, 3
"""

_ADDED_COLUMNS = "middle_initial, dependents, coverage_start"
_BEFORE_EVOLUTION = f"""(
    SELECT *, NULL::VARCHAR AS middle_initial, NULL::INTEGER AS dependents, NULL::DATE AS coverage_start
    FROM {deduplicate_sql(accepted_rows_sql(landed_rows_sql(f"(SELECT * FROM {LATEST_DELIVERIES} WHERE {IS_EARLY})")))})"""
_EVOLVED_ROWS = f"""(
    SELECT *, fields[list_position(names, 'middle_initial')] AS middle_initial,
           {integer("fields[list_position(names, 'dependents')]")} AS dependents,
           {iso_date("fields[list_position(names, 'coverage_start')]")} AS coverage_start
    FROM {accepted_rows_sql(landed_rows_sql(f"(SELECT * FROM {LATEST_DELIVERIES} WHERE NOT {IS_EARLY})"))})"""
_EVOLVED_BATCH = deduplicate_sql(
    _EVOLVED_ROWS,
    order=f"{BATCH_SORT_ORDER}, {_ADDED_COLUMNS}",
    refreshed=f"{UPDATABLE_COLUMNS}, {_ADDED_COLUMNS}",
)

SCHEMA_EVOLUTION_MERGE = f"""
SELECT * FROM {merged(_BEFORE_EVOLUTION, _EVOLVED_BATCH, f"{RECORD}, {_ADDED_COLUMNS}", f"{UPDATABLE_COLUMNS}, {_ADDED_COLUMNS}")}
"""

RETYPE_ZIP_TO_TEXT = f"""
SELECT * REPLACE (CASE WHEN zip5 BETWEEN 0 AND 99999 THEN printf('%05d', zip5) END AS zip5)
FROM (SELECT 0 AS commit_version, 'snapshot' AS change_type, {SERVING} FROM member_roster
      UNION ALL SELECT commit_version, change_type, {SERVING} FROM roster_changes)
"""

"""DuckDB reference queries for the time travel and gold table plans."""

from rosterdock.plans.inputs_sql import (
    KEY,
    SERVING,
    CHANGE_SIGN,
    format_columns,
    same,
    utc_day,
    version_counts_sql,
    version_rows_sql,
)

ROSTER_AS_OF_VERSION = f"SELECT * FROM {version_rows_sql('180')}"


def _members_as_of_sql(day: str) -> str:
    version_sql = f"""(SELECT coalesce(max(commit_version), 0) FROM roster_changes
                   WHERE commit_time <= TIMESTAMPTZ '{day} 00:00:00+00')"""
    return f"""
    SELECT DATE '{day}' AS as_of_date, client_id, {version_sql} AS commit_version,
           count(DISTINCT member_id) AS total_members, CAST(sum(copies) AS BIGINT) AS stored_rows
    FROM {version_counts_sql(version_sql)} GROUP BY client_id
    """


MEMBERS_AS_OF_DATES = " UNION ALL ".join(
    map(
        _members_as_of_sql,
        ("2026-01-01", "2026-01-15", "2026-02-01", "2026-02-15", "2026-03-01"),
    )
)

NET_CHANGES = f"""
WITH earlier AS MATERIALIZED {version_rows_sql("100")}, later AS MATERIALIZED {version_rows_sql("250")}
SELECT CASE WHEN EXISTS (SELECT 1 FROM earlier e WHERE {same("e", "d")})
            THEN 'update_postimage' ELSE 'insert' END AS change_type, d.*
FROM (FROM later EXCEPT ALL FROM earlier) d
UNION ALL
SELECT CASE WHEN EXISTS (SELECT 1 FROM later l WHERE {same("l", "d")}) THEN 'update_preimage' ELSE 'delete' END, d.*
FROM (FROM earlier EXCEPT ALL FROM later) d
"""

MEMBER_HISTORY = f"""
WITH steps AS (
         SELECT {SERVING}, commit_version,
                sum(sum(step)) OVER (PARTITION BY {SERVING} ORDER BY commit_version) > 0 AS is_held
         FROM (SELECT {SERVING}, 0 AS commit_version, 1 AS step FROM member_roster
               UNION ALL SELECT {SERVING}, commit_version, {CHANGE_SIGN} FROM roster_changes)
         GROUP BY {SERVING}, commit_version),
     ends AS (
         SELECT *, min(commit_version) FILTER (NOT is_held)
                   OVER (PARTITION BY {SERVING} ORDER BY commit_version DESC) AS valid_to_version
         FROM steps)
SELECT {SERVING}, min(commit_version) AS valid_from_version, valid_to_version FROM ends WHERE is_held GROUP BY ALL
"""

COMMIT_HISTORY = """
SELECT *, CAST((SELECT count(*) FROM member_roster)
               + sum(inserted - deleted) OVER (ORDER BY commit_version) AS BIGINT) AS rows_after
FROM (SELECT commit_version, min(commit_time) AS commit_time,
             count(*) FILTER (change_type = 'insert') AS inserted,
             count(*) FILTER (change_type = 'update_postimage') AS updated,
             count(*) FILTER (change_type = 'delete') AS deleted,
             count(DISTINCT client_id) AS clients_touched
      FROM roster_changes GROUP BY commit_version)
"""

PLAN_SWITCHES = f"""
SELECT a.plan_id AS from_plan, b.plan_id AS to_plan,
       count(DISTINCT row(a.commit_version, {format_columns("a.{0}", KEY)})) AS switches,
       count(DISTINCT a.member_id) AS total_members
FROM roster_changes a JOIN roster_changes b ON a.commit_version = b.commit_version AND {same("a", "b")}
WHERE a.change_type = 'update_preimage' AND b.change_type = 'update_postimage' AND a.plan_id != b.plan_id
GROUP BY ALL
"""


def memberships_sql(column: str) -> str:
    """Build a subquery for the (``column``, ``member_id``) pairs that remain after applying the full change feed."""
    return f"""(
        SELECT {column}, member_id
        FROM (SELECT {column}, member_id, 1 AS step FROM member_roster
              UNION ALL SELECT {column}, member_id, {CHANGE_SIGN} FROM roster_changes)
        GROUP BY {column}, member_id HAVING sum(step) > 0)"""


GOLD_MEMBERS_INCREMENTAL = f"SELECT client_id, count(*) AS total_members FROM {memberships_sql('client_id')} GROUP BY 1"

GOLD_PLAN_ENROLLMENT_DAILY = f"""
SELECT plan_id, report_date,
       CAST(coalesce(sum(step) FILTER (day = report_date), 0) AS BIGINT) AS net_change,
       CAST(coalesce(sum(step) FILTER (day IS NULL OR day <= report_date), 0) AS BIGINT) AS enrolled_rows
FROM (SELECT *, DATE '2026-01-01' + CAST(unnest(range(59)) AS INTEGER) AS report_date
      FROM (SELECT plan_id, NULL AS day, 1 AS step FROM member_roster
            UNION ALL SELECT plan_id, {utc_day("commit_time")}, {CHANGE_SIGN} FROM roster_changes))
GROUP BY plan_id, report_date
"""

CHANGE_FEED_FAULTS = f"""
WITH steps AS (SELECT {SERVING}, commit_version, sum(step) AS added
               FROM (SELECT {SERVING}, 0 AS commit_version, 1 AS step FROM member_roster
                     UNION ALL SELECT {SERVING}, commit_version, {CHANGE_SIGN} FROM roster_changes) GROUP BY ALL),
     absent AS (SELECT commit_version, sum(greatest(-added - greatest(before, 0), 0)) AS copies
                FROM (SELECT *, sum(added) OVER (PARTITION BY {SERVING} ORDER BY commit_version) - added AS before
                      FROM steps) GROUP BY 1),
     unpaired AS (SELECT commit_version, sum(abs(balance)) AS images
                  FROM (SELECT commit_version, sum({CHANGE_SIGN}) AS balance FROM roster_changes
                        WHERE change_type NOT IN ('insert', 'delete') GROUP BY commit_version, {KEY}) GROUP BY 1)
SELECT commit_version, change_rows, unknown_types, coalesce(images, 0)::BIGINT AS unpaired_images,
       copies::BIGINT AS absent_removals, unknown_types + unpaired_images + absent_removals = 0 AS is_sound
FROM (SELECT commit_version, count(*) AS change_rows, count(*) FILTER ({CHANGE_SIGN} = 0) AS unknown_types
      FROM roster_changes GROUP BY 1)
JOIN absent USING (commit_version) LEFT JOIN unpaired USING (commit_version)
"""

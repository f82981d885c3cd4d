"""DuckDB reference SQL for the expected results of the privacy plans."""

from rosterdock.plans.inputs_sql import (
    ACCEPTED_FEED,
    CLIENT,
    FIELDS,
    format_columns,
    merged,
    deduplicate_sql,
)

_TOKEN = "sha256('demo-salt|{0}|' || CAST({0} AS VARCHAR))"
_ZIP3 = "CASE WHEN zip5 BETWEEN 0 AND 99999 THEN printf('%03d', zip5 // 100) END"
_DECADE = "CAST(floor(year(dob) / 10) * 10 AS INTEGER)"


def is_covered(alias: str, time_condition: str = "true") -> str:
    """Build a SQL predicate for whether an erasure request ``e`` meeting ``time_condition`` applies to the row."""
    return f"""(EXISTS (SELECT 1 FROM erasure_requests e WHERE e.member_id = {alias}.member_id AND {time_condition})
             OR EXISTS (SELECT 1 FROM erasure_requests e
                        WHERE e.member_id IS NULL AND e.client_id = {alias}.client_id AND {time_condition}))"""


_PSEUDONYMS = f"""{_TOKEN.format("member_id")} AS member_token,
       {format_columns(_TOKEN + " AS {0}_token", "first_name, last_name, phone, email")},
       CAST(year(dob) AS INTEGER) AS birth_year, {_ZIP3} AS zip3, gender, plan_id, client_id"""

PSEUDONYMIZE_ROSTER = f"SELECT {_PSEUDONYMS} FROM member_roster"

_FIRST_BATCH, _SECOND_BATCH = (
    deduplicate_sql(
        f"(SELECT * FROM {ACCEPTED_FEED} WHERE landed_at {operator} TIMESTAMPTZ '2026-03-15 00:00:00+00')"
    )
    for operator in ("<", ">=")
)

TOKENIZED_INGEST = f"""
SELECT {_PSEUDONYMS}, creation_date, member_id, first_name, last_name, phone, email
FROM {merged(_FIRST_BATCH, _SECOND_BATCH)}
"""

ANONYMIZED_COPY = f"""
SELECT {format_columns("CASE WHEN NOT suppressed THEN {0} END AS {0}", "birth_decade, zip3, gender")}, plan_id, suppressed
FROM (SELECT *, count(DISTINCT member_id) OVER (PARTITION BY birth_decade, zip3, gender) < 5 AS suppressed
      FROM (SELECT *, {_DECADE} AS birth_decade, {_ZIP3} AS zip3 FROM member_roster))
"""


def _reidentification_risk_sql(detail_level: str, quasi_identifiers: str) -> str:
    return f"""
    SELECT '{detail_level}' AS detail, count(DISTINCT traits) AS group_count,
           count(DISTINCT traits) FILTER (size = 1) AS single_groups,
           count(DISTINCT traits) FILTER (size < 5) AS small_groups,
           count(DISTINCT member_id) FILTER (size < 5) AS members_at_risk
    FROM (SELECT member_id, row({quasi_identifiers}) AS traits, count(DISTINCT member_id) OVER (PARTITION BY {quasi_identifiers}) AS size
          FROM member_roster)
    """


REIDENTIFICATION_RISK = f"""
{_reidentification_risk_sql("exact", "dob, zip5, gender")}
UNION ALL {_reidentification_risk_sql("year", f"year(dob), {_ZIP3}, gender")}
UNION ALL {_reidentification_risk_sql("decade", f"{_DECADE}, {_ZIP3}, gender")}
"""

_MASKED_FIELD = f"""
    CASE (SELECT max(coalesce(list_position(['show', 'mask', 'hash'], treatment), 4)) FROM access_policies p
          WHERE p.role_name = r.role_name AND p.field_name = '{{0}}')
         WHEN 1 THEN CAST({{0}} AS VARCHAR)
         WHEN 2 THEN regexp_replace(CAST({{0}} AS VARCHAR)[:-3], '(?s).', '*', 'g') || right(CAST({{0}} AS VARCHAR), 2)
         WHEN 3 THEN {_TOKEN} END AS {{0}}"""

_ALL_ROLES = (
    "unnest((SELECT list(DISTINCT role_name) FROM access_policies)) AS role_name"
)

ROLE_VIEWS = f"""
SELECT role_name, client_id, {format_columns(_MASKED_FIELD, FIELDS)} FROM (SELECT *, {_ALL_ROLES} FROM member_roster) r
"""

# Expected release rows after the load and erasures. Surrogate keys are excluded because their values are random.
RELEASED_ROWS = f"""
WITH kept AS MATERIALIZED (
    SELECT * FROM {merged("member_roster", deduplicate_sql(ACCEPTED_FEED))} m WHERE NOT {is_covered("m")})
SELECT role_name, 2 - CAST(member_id IN (SELECT member_id FROM member_roster) AS INTEGER) AS release_no, client_id,
       {format_columns(_MASKED_FIELD, FIELDS)}
FROM (SELECT *, {_ALL_ROLES} FROM kept) r
"""

AUDIT_PII_SCAN = """
SELECT client_id, regexp_replace(file_name, '[0-9]{6,}', '#', 'g') AS redacted_name,
       count(DISTINCT run) AS leaking_runs, audit_entries
FROM (SELECT *, unnest(regexp_extract_all(file_name, '[0-9]{6,}')) AS run
      FROM (SELECT client_id, file_name, count(*) AS audit_entries FROM ingest_audit GROUP BY ALL))
WHERE run IN (SELECT CAST(member_id AS VARCHAR) FROM member_roster UNION SELECT phone FROM member_roster)
GROUP BY client_id, file_name, audit_entries
"""

ERASE_MEMBERS = f"SELECT * FROM member_roster r WHERE NOT {is_covered('r')}"

ERASE_HISTORY = f"""
SELECT source_table, client_id, count(*) AS rows_before, count(*) FILTER (NOT is_covered) AS rows_after,
       count(*) FILTER (is_covered) AS rows_erased
FROM (SELECT *, {is_covered("r")} AS is_covered
      FROM (SELECT 'member_roster' AS source_table, member_id, client_id FROM member_roster
            UNION ALL SELECT 'roster_changes', member_id, client_id FROM roster_changes
            UNION ALL SELECT 'quarantine_log', member_id, {CLIENT} FROM quarantine_log) r)
GROUP BY ALL
"""

ERASURE_SUPPRESSION = f"""
SELECT file_path, count(*) FILTER (NOT is_blocked) AS passed_rows, count(*) FILTER (is_blocked) AS blocked_rows,
       count(DISTINCT member_id) FILTER (is_blocked) AS blocked_members
FROM (SELECT *, {is_covered("f", "e.requested_at <= f.landed_at")} AS is_blocked FROM {ACCEPTED_FEED} f)
GROUP BY file_path
"""

ERASURE_PREVIEW = """
SELECT request_id,
       CASE WHEN r.member_id NOT NULL THEN 'person' WHEN r.client_id NOT NULL THEN 'client' ELSE 'nothing' END AS scope,
       count(m.member_id) AS covered_rows,
       count(DISTINCT row(first_name, last_name)) FILTER (m.member_id NOT NULL) AS name_count,
       count(DISTINCT m.client_id) AS client_count
FROM (SELECT DISTINCT * FROM erasure_requests) r
LEFT JOIN member_roster m ON coalesce(m.member_id = r.member_id, m.client_id = r.client_id)
GROUP BY 1, 2
"""

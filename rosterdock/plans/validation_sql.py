"""DuckDB reference queries that define the expected output of the cleaning, validation and profiling plans."""

from rosterdock.plans.inputs_sql import (
    BIRTH_DATE,
    VALIDATED_FEED,
    CLIENT,
    FIELD_NAMES,
    FIELDS,
    FILE_NAME,
    NAME_DATE,
    RECORD,
    validated_rows_sql,
    format_columns,
    file_counts_sql,
    iso_date,
)

FILE_LINEAGE = f"""
SELECT file_path, file_name, client_id, creation_date, count(*) AS total_rows FROM {VALIDATED_FEED} GROUP BY ALL
"""

STANDARDIZE_MEMBERS = f"SELECT {FIELDS}, file_path FROM {VALIDATED_FEED}"

QUARANTINE_ROWS = f"SELECT {FIELDS}, file_path, quarantine_reason FROM {VALIDATED_FEED} WHERE len(quarantine_reason) > 0"

VALID_MEMBERS = f"""
SELECT DISTINCT {RECORD}, total_rows
FROM (SELECT *, count(*) OVER (PARTITION BY file_path) AS total_rows FROM {VALIDATED_FEED})
WHERE len(quarantine_reason) = 0
"""

FILE_AUDIT = f"SELECT *, invalid_count - quarantined_count AS duplicate_count FROM {file_counts_sql(VALIDATED_FEED)}"

STRICT_DOB_GATE = rf"""
SELECT file_path, count(*) FILTER (is_fatal) AS fatal_rows, count(*) FILTER (NOT claims) AS missing_rows,
       min(dob) FILTER (is_fatal) AS first_fatal, fatal_rows = 0 AS loadable
FROM (SELECT file_path, dob,
             coalesce(regexp_matches(dob, ' |\d\d/\d\d/\d\d\d\d|\d\d\d\d/\d\d/\d\d|\d\d\d\d-\d\d-\d\d'), false)
                 AS claims,
             claims AND {BIRTH_DATE} IS NULL AS is_fatal
      FROM member_feed)
GROUP BY file_path
"""

MISNAMED_FILES = rf"""
SELECT file_name, CASE WHEN guess.digits != '' THEN guess.client END AS guessed_client,
       {iso_date("guess.digits")} AS guessed_date,
       coalesce(guessed_client IN (SELECT client_id FROM feed_sources), false) AS is_listed, total_rows
FROM (SELECT *, regexp_extract(file_name, '(?s)^(.*)_(\d\d\d\d-\d\d-\d\d)', ['client', 'digits']) AS guess
      FROM (SELECT {FILE_NAME} AS file_name, count(*) AS total_rows FROM member_feed GROUP BY 1))
WHERE NOT (regexp_full_match(file_name, '[^_]+_\d\d\d\d-\d\d-\d\d(_\d+)?\.csv') AND {NAME_DATE} IS NOT NULL)
"""

FIELD_PROFILE = f"""
SELECT client_id, field_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM (SELECT {CLIENT} AS client_id, unnest({FIELD_NAMES}) AS field_name, unnest([{FIELDS}]) AS value FROM member_feed)
GROUP BY ALL
"""

BIRTH_DATE_CHECKS = f"""
SELECT client_id,
       CASE WHEN dob IS NULL THEN 'unreadable' WHEN written[3] = '/' THEN 'MM/dd/yyyy'
            WHEN written[5] = '/' THEN 'yyyy/dd/MM' WHEN written[3] = ' ' THEN 'dd MMM yyyy'
            ELSE 'yyyy-MM-dd' END AS dob_format,
       count(*) AS total_rows,
       count(*) FILTER (contains(written, '/') AND day(dob) <= 12 AND day(dob) != month(dob)) AS ambiguous_rows,
       count(*) FILTER (dob > creation_date) AS future_rows,
       count(*) FILTER (year(dob) < year(creation_date) - 120) AS too_old_rows
FROM {validated_rows_sql("(SELECT *, dob AS written FROM member_feed)")}
GROUP BY ALL
"""


def numbered_rows_sql(raw_rows: str) -> str:
    """Build a subquery that adds a ``line`` number to the raw rows to distinguish duplicates."""
    return f"(SELECT *, row_number() OVER () AS line FROM {raw_rows})"


def rule_failures_sql(numbered_rows: str) -> str:
    """Build a subquery with one row per numbered raw row and client ``rule_id`` that it fails."""
    return f"""(
        SELECT *, [{FIELDS}][list_position({FIELD_NAMES}, field_name)] AS value
        FROM (SELECT *, {CLIENT} AS client_id FROM {numbered_rows}) JOIN feed_rules USING (client_id)
        WHERE is_enabled AND list_contains({FIELD_NAMES}, field_name) AND CASE rule_kind
              WHEN 'required' THEN value IS NULL OR trim(value, ' ') = ''
              WHEN 'prefix' THEN NOT starts_with(value, rule_arg)
              WHEN 'one_of' THEN NOT list_contains(string_split(rule_arg, '|'), value)
              WHEN 'max_length' THEN regexp_full_match(rule_arg, '[0-9]{{1,9}}')
                                     AND length(value) > TRY_CAST(rule_arg AS INT)
              WHEN 'digits' THEN NOT regexp_full_match(value, '[0-9]+') END)"""


RULE_DRIVEN_VALIDATION = f"""
SELECT file_path, member_id, list(rule_id ORDER BY rule_id) AS failed_rules
FROM {rule_failures_sql(numbered_rows_sql("member_feed"))} GROUP BY line, file_path, member_id
"""

_TRANSFORMED_FIELD = """
    list_reduce(
        list_prepend([NULL, NULL, {0}], list_filter(coalesce(steps, []), lambda step: step[1] = '{0}')),
        lambda done, step: [NULL, NULL, CASE step[2] WHEN 'trim' THEN trim(done[3], ' ')
                                                     WHEN 'upper' THEN upper(replace(done[3], 'ß', 'ss'))
                                                     WHEN 'lower' THEN lower(done[3])
                                                     WHEN 'fill' THEN coalesce(done[3], step[3])
                                                     ELSE done[3] END])[3] AS {0}"""

RULE_DRIVEN_TRANSFORMS = f"""
SELECT {format_columns(_TRANSFORMED_FIELD, FIELDS)}, file_path
FROM member_feed
LEFT JOIN (SELECT client_id, list([field_name, rule_kind, rule_arg] ORDER BY rule_id) AS steps
           FROM feed_rules WHERE is_enabled GROUP BY client_id) ON client_id = {CLIENT}
"""

RESENT_FILES = f"""
SELECT file_path, first(file_path) OVER (PARTITION BY content ORDER BY landed, file_path) AS first_path,
       len(content) AS total_rows
FROM (SELECT file_path, min(landed_at) AS landed, list_sort(list([{FIELDS}])) AS content FROM member_feed GROUP BY 1)
QUALIFY file_path != first_path
"""

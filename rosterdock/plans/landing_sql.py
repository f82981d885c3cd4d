"""DuckDB reference SQL for the expected results of the landing file plans."""

from rosterdock.plans.inputs_sql import (
    FIELD_NAMES,
    FIELDS,
    LATEST_DELIVERIES,
    PASSES_BATCH_CHECKS,
    RECORD,
    validated_rows_sql,
    format_columns,
    file_lines_sql,
    iso_date,
    landed_rows_sql,
    split_files_sql,
)

READ_LANDING_CSV = (
    f"SELECT file_path AS file_name, {FIELDS} FROM {landed_rows_sql(LATEST_DELIVERIES)}"
)

READ_BY_HEADER = f"""
SELECT file_name, {format_columns("fields[list_position(names, '{0}')] AS {0}", FIELDS)} FROM {file_lines_sql(LATEST_DELIVERIES)}
"""

RAGGED_LINES = f"""
SELECT f.file_name, CAST(coalesce(len(f.names), 0) AS INTEGER) AS header_fields,
       count(l.line) AS total_rows,
       count(*) FILTER (len(l.fields) < len(f.names)) AS short_rows,
       count(*) FILTER (len(l.fields) > len(f.names)) AS long_rows,
       count(*) FILTER (l.line = f.header) AS header_repeats
FROM {split_files_sql(LATEST_DELIVERIES)} f LEFT JOIN {file_lines_sql(LATEST_DELIVERIES)} l USING (file_name)
GROUP BY ALL
"""

UNPROCESSED_FILES = f"""
SELECT file_name, md5(csv_text) AS checksum, strlen(csv_text) AS size_bytes,
       file_name IN (SELECT file_name FROM ingest_audit) AS known_name
FROM {LATEST_DELIVERIES} d
WHERE NOT EXISTS (SELECT 1 FROM ingest_audit a WHERE a.file_name = d.file_name AND a.checksum = md5(d.csv_text))
"""

VERIFY_CHECKSUMS = """
SELECT drop_id, file_name, md5(csv_text) AS checksum,
       CASE WHEN coalesce(trim(sent_md5, ' '), '') = '' THEN 'absent'
            WHEN lower(trim(sent_md5, ' ')) = md5(csv_text) THEN 'match' ELSE 'mismatch' END AS status,
       first_value(drop_id) OVER (PARTITION BY md5(csv_text) ORDER BY landed_at, drop_id) AS first_drop_id
FROM landing_files
"""

BATCH_VALID_MEMBERS = f"""
SELECT DISTINCT {RECORD}, total_rows, checksum
FROM (SELECT *, count(*) OVER (PARTITION BY file_name) AS total_rows FROM {validated_rows_sql(landed_rows_sql(LATEST_DELIVERIES))})
JOIN (SELECT file_name, md5(csv_text) AS checksum FROM {LATEST_DELIVERIES}) USING (file_name)
WHERE {PASSES_BATCH_CHECKS}
"""

_REGISTERED_FILES = f"""(
    SELECT f.file_name, f.names, v.field_list,
           coalesce(list_transform(v.field_list, lambda entry: lower(trim(entry.field_name, ' '))),
                    {FIELD_NAMES}) AS registered
    FROM {split_files_sql(LATEST_DELIVERIES)} f
    LEFT JOIN feed_sources s ON s.client_id = split_part(f.file_name, '_', 1)
    LEFT JOIN schema_versions v USING (schema_id)
    WHERE f.header IS NOT NULL)"""

SCHEMA_DRIFT = f"""
SELECT file_name, field_name,
       CASE WHEN file_position IS NULL THEN 'missing'
            WHEN registered_position IS NULL THEN 'added'
            WHEN len(list_filter(names, lambda name: name = field_name)) > 1 THEN 'repeated'
            WHEN file_position != registered_position THEN 'moved' END AS drift,
       file_position, registered_position
FROM (SELECT *, list_position(names, field_name) AS file_position,
             list_position(registered, field_name) AS registered_position
      FROM (SELECT *, unnest(list_distinct(names || registered)) AS field_name FROM {_REGISTERED_FILES}))
WHERE field_name != '' AND drift IS NOT NULL
"""

_ADDED_VALUES = f"""(
    SELECT c.file_name, c.field_name, l.fields[list_position(c.names, c.field_name)] AS value,
           regexp_full_match(value, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]') AS is_boolean,
           regexp_full_match(value, '-?[0-9]{{1,9}}') AS is_int,
           regexp_full_match(value, '-?[0-9]+([.][0-9]+)?') AS is_double,
           CASE WHEN value IS NOT NULL THEN {iso_date("value")} IS NOT NULL END AS is_date
    FROM (SELECT file_name, names, unnest(list_distinct(names)) AS field_name FROM {split_files_sql(LATEST_DELIVERIES)}) c
    LEFT JOIN {file_lines_sql(LATEST_DELIVERIES)} l USING (file_name)
    WHERE c.field_name != '' AND NOT list_contains({FIELD_NAMES}, c.field_name))"""

INFER_ADDED_COLUMNS = f"""
SELECT split_part(file_name, '_', 1) AS client_id, field_name,
       count(DISTINCT file_name) AS file_count, count(value) AS filled_values,
       CASE WHEN bool_and(is_boolean) THEN 'boolean' WHEN bool_and(is_int) THEN 'int'
            WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_date) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM {_ADDED_VALUES} GROUP BY 1, 2
"""

REGISTERED_TYPE_VIOLATIONS = f"""
SELECT file_name, field_name, field_type, count(value) AS filled_values,
       count(value) FILTER (NOT fits) AS bad_values, min(value) FILTER (NOT fits) AS first_bad
FROM (SELECT *, field_list[list_position(registered, field_name)].field_type AS field_type,
             CASE field_type WHEN 'boolean' THEN is_boolean WHEN 'int' THEN is_int
                             WHEN 'double' THEN is_double WHEN 'date' THEN is_date ELSE true END AS fits
      FROM {_ADDED_VALUES} JOIN {_REGISTERED_FILES} USING (file_name)
      WHERE list_contains(registered, field_name))
GROUP BY ALL
"""

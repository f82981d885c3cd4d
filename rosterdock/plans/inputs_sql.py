"""Shared DuckDB SQL builders for parsing deliveries, cleaning, merging and time travel.

This reference SQL favors clarity over scalability and shares no code with the operators.
"""

FIELDS = "member_id, first_name, last_name, dob, gender, phone, email, zip5, plan_id"
FIELD_NAMES = FIELDS.split(", ")
KEY = "member_id, first_name, last_name"
RECORD = f"{FIELDS}, file_name, client_id, creation_date"
SERVING = f"{RECORD}, ingestion_time"
BATCH_SORT_ORDER = "creation_date, file_name, dob, gender, phone, email, zip5, plan_id"
UPDATABLE_COLUMNS = "phone, email, zip5, plan_id, creation_date"
CHANGE_SIGN = """CASE WHEN change_type IN ('insert', 'update_postimage') THEN 1
               WHEN change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END"""


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Apply the template to each column in a comma-separated list and join the results."""
    return separator.join(template.format(column) for column in columns.split(", "))


def same(left_alias: str, right_alias: str, columns: str = KEY) -> str:
    """Build a null-safe equality condition on the given columns of two table aliases."""
    return format_columns(
        f"{left_alias}.{{0}} IS NOT DISTINCT FROM {right_alias}.{{0}}", columns, " AND "
    )


def nulls_first(columns: str) -> str:
    return format_columns("{0} NULLS FIRST", columns)


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def integer(text: str) -> str:
    pattern = r"^[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS INTEGER)"


def _parse_date_branch(text: str, pattern: str, date_format: str) -> str:
    is_date = f"regexp_full_match({text}, '{pattern}') AND NOT contains({text}, '0000')"
    return f"WHEN {is_date} THEN CAST(try_strptime({text}, '{date_format}') AS DATE)"


def iso_date(text: str) -> str:
    return (
        f"CASE {_parse_date_branch(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}', '%Y-%m-%d')} END"
    )


FILE_NAME = "string_split(file_path, '/')[-1]"
CLIENT = f"split_part({FILE_NAME}, '_', 1)"
NAME_DATE = iso_date("left(split_part(file_name, '_', 2), 10)")
BIRTH_DATE = f"""CASE {_parse_date_branch("dob", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")}
                      {_parse_date_branch("dob", "[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%d/%m")}
                      {_parse_date_branch("dob", "[0-9]{2} [A-Za-z]{3} [0-9]{4}", "%d %b %Y")}
                      {_parse_date_branch("dob", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")} END"""


def validated_rows_sql(raw_rows: str, creation_date: str = NAME_DATE) -> str:
    """Build a subquery that cleans raw rows and adds lineage and ``quarantine_reason``. Other columns pass through."""
    return rf"""(
        SELECT *, list_filter([
            CASE WHEN member_id IS NULL OR plan_id IS NULL OR left(plan_id, 3) != 'PLN'
                 THEN 'Missing or invalid member_id/plan_id' END,
            CASE WHEN member_id IS NULL THEN 'Invalid member_id format (cannot cast to int)' END,
            CASE WHEN dob IS NULL THEN 'Invalid or unparsable dob' END,
            CASE WHEN creation_date IS NULL THEN 'Invalid file name' END
        ], lambda reason: reason IS NOT NULL) AS quarantine_reason
        FROM (
            SELECT * REPLACE (
                CAST({integer("member_id")} AS BIGINT) AS member_id,
                {BIRTH_DATE} AS dob,
                CASE WHEN gender IN ('F', 'f') THEN 'FEMALE' WHEN gender IN ('M', 'm') THEN 'MALE'
                     ELSE upper(replace(gender, 'ß', 'ss')) END AS gender,
                regexp_replace(phone, '[-() \t\n\x0b\f\r]', '', 'g') AS phone,
                {integer("left(trim(zip5, ' '), 5)")} AS zip5
            ), split_part(file_name, '_', 1) AS client_id, {creation_date} AS creation_date
            FROM (SELECT *, {FILE_NAME} AS file_name FROM {raw_rows})))"""


def accepted_rows_sql(raw_rows: str, creation_date: str = NAME_DATE) -> str:
    return f"(SELECT * FROM {validated_rows_sql(raw_rows, creation_date)} WHERE len(quarantine_reason) = 0)"


def deduplicate_sql(
    source: str,
    key: str = KEY,
    order: str = BATCH_SORT_ORDER,
    refreshed: str = UPDATABLE_COLUMNS,
) -> str:
    """Build a subquery that keeps the first row per key, taking the ``refreshed`` columns from the latest row.

    ``order`` determines the first row and breaks ties between rows with the latest ``creation_date``.
    """
    row_number_prefix = f"row_number() OVER (PARTITION BY {key} ORDER BY"
    return f"""(
        WITH batch AS MATERIALIZED (SELECT * FROM {source})
        SELECT f.* REPLACE ({format_columns("n.{0} AS {0}", refreshed)})
        FROM (SELECT * FROM batch QUALIFY {row_number_prefix} {nulls_first(order)}) = 1) f
        JOIN (SELECT * FROM batch QUALIFY {row_number_prefix} creation_date DESC, {nulls_first(order)}) = 1) n
          ON {same("f", "n", key)})"""


def merged(
    target: str,
    deduplicated_batch: str,
    columns: str = RECORD,
    refreshed: str = UPDATABLE_COLUMNS,
) -> str:
    """Build a subquery for the result of upserting a deduplicated batch into the target."""
    update_exprs = format_columns(
        "CASE WHEN b.creation_date > s.creation_date THEN b.{0} ELSE s.{0} END AS {0}",
        refreshed,
    )
    return f"""(
        WITH s AS MATERIALIZED (SELECT {columns} FROM {target}),
             b AS MATERIALIZED (SELECT {columns} FROM {deduplicated_batch})
        SELECT s.* REPLACE ({update_exprs}) FROM s LEFT JOIN b ON {same("s", "b")}
        UNION ALL
        SELECT b.* FROM b ANTI JOIN s ON {same("s", "b")})"""


def file_counts_sql(
    validated_rows: str, is_valid: str = "len(quarantine_reason) = 0"
) -> str:
    """Build a subquery for the per-file audit counts."""
    return f"""(
        SELECT file_path, file_name, client_id, count(*) AS total_rows,
               count(DISTINCT row({FIELDS})) FILTER ({is_valid}) AS valid_count,
               total_rows - valid_count AS invalid_count,
               count(*) FILTER (NOT ({is_valid})) AS quarantined_count
        FROM {validated_rows} GROUP BY file_path, file_name, client_id)"""


def latest_deliveries_sql(condition: str = "true") -> str:
    return f"""(SELECT * FROM landing_files WHERE {condition}
                QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, drop_id DESC) = 1)"""


def line_fields_sql(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1)"""
    return f"""list_transform({raw_fields}, lambda piece: nullif(regexp_replace(piece, '^"([^"]*)"$', '\\1'), ''))"""


def split_files_sql(deliveries: str) -> str:
    """Build a subquery that splits each delivery into its ``header``, column ``names`` and ``body`` lines."""
    return rf"""(
        SELECT *, lines[1] AS header, lines[2:] AS body,
               list_transform({line_fields_sql("lines[1]")}, lambda name: lower(trim(name, ' '))) AS names
        FROM (SELECT * EXCLUDE (csv_text), list_filter(
                  regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r\n|\r|\n'),
                  lambda line: regexp_matches(line, '[^ \t\x0b\f]')) AS lines
              FROM {deliveries}))"""


def file_lines_sql(deliveries: str) -> str:
    """Build a subquery that explodes deliveries into one row per data ``line``, with its parsed ``fields``."""
    return f"""(SELECT *, {line_fields_sql("line")} AS fields
                FROM (SELECT file_name, header, names, unnest(body) AS line FROM {split_files_sql(deliveries)}))"""


def landed_rows_sql(deliveries: str) -> str:
    """Build a subquery that parses deliveries by column position, matching the CSV reader's output."""
    field_exprs = ", ".join(
        f"fields[{position}] AS {name}"
        for position, name in enumerate(FIELD_NAMES, start=1)
    )
    return f"(SELECT {field_exprs}, file_name AS file_path, names, fields FROM {file_lines_sql(deliveries)})"


def version_counts_sql(version: str) -> str:
    """Build a subquery for the distinct serving table rows as of a version, with occurrence counts in ``copies``."""
    return f"""(
        SELECT {SERVING}, CAST(sum(step) AS BIGINT) AS copies
        FROM (SELECT {SERVING}, 1 AS step FROM member_roster
              UNION ALL SELECT {SERVING}, {CHANGE_SIGN} FROM roster_changes WHERE commit_version <= {version})
        GROUP BY ALL HAVING copies > 0)"""


def version_rows_sql(version: str) -> str:
    return f"(SELECT {SERVING} FROM (SELECT *, unnest(range(copies)) FROM {version_counts_sql(version)}))"


IS_EARLY = "landed_at < TIMESTAMPTZ '2026-03-12 00:00:00+00'"
PASSES_BATCH_CHECKS = (
    "len(list_filter(quarantine_reason, lambda reason: reason NOT LIKE '%dob')) = 0"
)
VALIDATED_FEED = validated_rows_sql("member_feed")
ACCEPTED_FEED = accepted_rows_sql("member_feed")
LATEST_DELIVERIES = latest_deliveries_sql()

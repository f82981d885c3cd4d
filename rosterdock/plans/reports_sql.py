"""DuckDB reference queries that define the expected output of the reports."""

ERROR_RATE = """CASE WHEN total_rows != 0 THEN sign(invalid_count) * sign(total_rows) * CAST(
    (20000 * abs(invalid_count::HUGEINT) + abs(total_rows)) // (2 * abs(total_rows::HUGEINT)) AS DOUBLE) / 100 END"""


def top_zips_sql(members: str) -> str:
    """Build a query for the top five zip codes by distinct member count."""
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT member_id) DESC, zip5) AS INTEGER) AS place,
           zip5, count(DISTINCT member_id) AS total_members
    FROM {members} WHERE zip5 IS NOT NULL GROUP BY zip5 QUALIFY place <= 5
    """


MEMBERS_BY_CLIENT = """
SELECT client_id, count(DISTINCT member_id) AS total_members, list_sort(list(DISTINCT member_id)) AS unique_members
FROM member_roster GROUP BY client_id
"""

MEMBER_ID_BLOCKS = """
SELECT client_id, member_id - (member_id % 65536 + 65536) % 65536 AS block_start,
       list_sort(list(DISTINCT member_id)) AS member_ids
FROM member_roster GROUP BY 1, 2
"""

TOP_ZIP_CODES = top_zips_sql("member_roster")

TOP_ZIPS_PER_CLIENT = """
SELECT client_id,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY count(DISTINCT member_id) DESC, zip5) AS INT) AS place,
       zip5, count(DISTINCT member_id) AS total_members
FROM member_roster WHERE zip5 IS NOT NULL GROUP BY client_id, zip5 QUALIFY place <= 5
"""

FILE_ERROR_RATES = f"SELECT file_name, client_id, {ERROR_RATE} AS ingestion_error_rate FROM ingest_audit"

ENROLLMENT_ROLLUP = """
SELECT CASE WHEN client_id IS NULL AND plan_id IS NULL THEN 'all' WHEN client_id IS NULL THEN 'plan'
            WHEN plan_id IS NULL THEN 'client' ELSE 'client_plan' END AS grain,
       client_id, plan_id, count(DISTINCT member_id) AS total_members, count(*) AS stored_rows,
       max(creation_date) AS latest_date
FROM member_roster GROUP BY CUBE (client_id, plan_id) HAVING count(*) > 0
"""

"""DuckDB reference queries for the identity resolution plans."""

# DuckDB computes Levenshtein distance on bytes, so first map the characters in each name pair to single-byte codes.
PROBABLE_DUPLICATES = """
WITH people AS (
         SELECT DISTINCT member_id, dob, zip5,
                string_split(lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')), '') AS name
         FROM member_roster WHERE member_id != 999999 AND first_name IS NOT NULL AND last_name IS NOT NULL),
     pairs AS (
         SELECT a.member_id AS low_member_id, b.member_id AS high_member_id, list_transform(
                    [a.name, b.name], lambda name: array_to_string(list_transform(
                        name, lambda letter: chr(list_position(list_sort(list_distinct(a.name || b.name)), letter))
                    ), '')) AS spelled
         FROM people a JOIN people b ON a.dob = b.dob AND a.zip5 = b.zip5 AND a.member_id < b.member_id)
SELECT low_member_id, high_member_id, CAST(min(levenshtein(spelled[1], spelled[2])) AS INTEGER) AS name_distance
FROM pairs GROUP BY ALL HAVING name_distance <= 2
"""


def _connected_components_sql(
    edges_sql: str, component_column: str, size_column: str
) -> str:
    """Build a query that labels each non-placeholder ID with the minimum ID and size of its connected component."""
    return f"""
    WITH RECURSIVE
         ids AS (SELECT DISTINCT member_id FROM member_roster WHERE member_id != 999999),
         given AS MATERIALIZED (SELECT * FROM ({edges_sql}) AS link(a, b) WHERE a IN (FROM ids) AND b IN (FROM ids)),
         links AS MATERIALIZED (SELECT a, b FROM given UNION SELECT b, a FROM given),
         reach AS (SELECT member_id, member_id AS reached FROM ids
                   UNION SELECT member_id, b FROM reach JOIN links ON reached = a)
    SELECT member_id, min(reached) AS {component_column}, count(*) AS {size_column} FROM reach GROUP BY member_id
    """


_SAME_PERSON_EDGES = f"""
    SELECT low_member_id, high_member_id FROM ({PROBABLE_DUPLICATES})
    UNION ALL SELECT left_member_id, right_member_id FROM match_reviews WHERE same_person
"""

RESOLVE_IDENTITIES = _connected_components_sql(
    _SAME_PERSON_EDGES, "person_id", "person_ids"
)

_SHARED_CONTACT_EDGES = """
    WITH contacts AS (
        SELECT * FROM (SELECT member_id, 'phone' AS kind, phone AS contact FROM member_roster
                       UNION SELECT member_id, 'email', lower(trim(email, ' ')) FROM member_roster)
        WHERE member_id != 999999 AND contact != '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20)
    SELECT a.member_id, b.member_id FROM contacts a JOIN contacts b USING (kind, contact)
"""

HOUSEHOLD_CLUSTERS = _connected_components_sql(
    _SHARED_CONTACT_EDGES, "cluster_id", "cluster_size"
)

"""Shared SQL fragments for the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Mapping

EXPIRED_IDS = "SELECT doc_id FROM doc_master WHERE discharge_date < DATE '2020-01-01'"
RUN_TIME = "TIMESTAMP '2023-01-01 00:00:00'"

REQUESTS = "SELECT DISTINCT * FROM purge_requests"
IS_ACCEPTED = (
    "coalesce(script = 2 OR (script = 1 AND coalesce(iteration, 100) > 0), false)"
)
ACCEPTED_REQUESTS = f"{REQUESTS} WHERE {IS_ACCEPTED}"

# Join each document to the first accepted request whose ID range contains it.
FIRST_REQUESTS = f"""
SELECT d.doc_id, r.* FROM doc_master d
JOIN ({ACCEPTED_REQUESTS}) r ON d.doc_id BETWEEN r.min_doc_id AND r.max_doc_id
QUALIFY row_number() OVER (PARTITION BY d.doc_id ORDER BY r.request_id) = 1
"""

SECOND_QUARTILE_IDS = """
SELECT doc_id FROM doc_master
QUALIFY row_number() OVER (ORDER BY doc_id)
    BETWEEN ceil(count(*) OVER () / 4) AND ceil(count(*) OVER () / 2)
"""


def covered_documents_sql(condition: str) -> str:
    """Build a query for the document IDs in the range of any request matching ``condition``."""
    return f"""
    SELECT doc_id FROM doc_master WHERE EXISTS (
        SELECT 1 FROM purge_requests WHERE {condition} AND doc_id BETWEEN min_doc_id AND max_doc_id)
    """


def build_delete_conditions(doc_ids_sql: str) -> dict[str, str]:
    """Map each core table to its delete predicate for the documents in ``doc_ids_sql``."""
    return {
        "doc_master": f"doc_id IN ({doc_ids_sql})",
        "doc_icd": f"doc_id IN ({doc_ids_sql})",
        "doc_cpt": f"doc_id IN ({doc_ids_sql})",
        "doc_code_map": f"""cpt_code_id IN (
            SELECT cpt_code_id FROM doc_cpt WHERE doc_id IN ({doc_ids_sql}))""",
        "doc_gsp": f"""gsp_id IN (
            SELECT gsp_id FROM doc_gsp WHERE replaced_at IS NULL
            AND (doc_id IN ({doc_ids_sql}) OR gsp_group_id IN ({doc_ids_sql})))""",
    }


def summary(delete_conditions: Mapping[str, str]) -> str:
    """Build a query that counts each table's deleted and remaining rows given its predicate."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, count(*) FILTER (gone) AS rows_deleted,
               count(*) FILTER (NOT gone) AS rows_after,
               coalesce(sum(id) FILTER (NOT gone), 0)::DECIMAL(38, 0) AS id_sum
        FROM (SELECT #1 AS id, coalesce({condition}, false) AS gone FROM {table} t)
        """ for table, condition in delete_conditions.items())


def format_timestamp_sql(timestamp: str) -> str:
    """Build an expression that formats a timestamp like ``Nov  5 2022  1:04PM``."""
    return f"""printf('%s %2d %s %2d:%s', strftime({timestamp}, '%b'), day({timestamp}),
        strftime({timestamp}, '%Y'), strftime({timestamp}, '%I')::INT,
        strftime({timestamp}, '%M%p'))"""


def seconds_between(start: str, end: str) -> str:
    """Build an expression that counts the second boundaries crossed between two timestamps."""
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"

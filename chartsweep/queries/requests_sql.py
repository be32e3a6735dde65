"""Reference DuckDB SQL for the expected results of the ``requests`` queries."""

from chartsweep.queries.common_sql import (
    ACCEPTED_REQUESTS,
    FIRST_REQUESTS,
    IS_ACCEPTED,
    REQUESTS,
    format_timestamp_sql,
)

VALIDATE_REQUESTS = f"""
SELECT request_id,
       CASE WHEN ok THEN 'ok' WHEN script = 1 THEN 'bad_batch_size'
            ELSE 'bad_script' END AS verdict,
       CASE WHEN ok THEN if(script = 1, 'normal', 'archive') END AS mode,
       CASE WHEN ok THEN if(script = 1, -28, -25) END AS mark,
       CASE WHEN ok THEN if(script = 1, coalesce(iteration, 100), 1) END AS batch_size,
       CASE WHEN ok THEN coalesce(delete_audit = 1, false) END AS with_audit,
       CASE WHEN ok THEN coalesce(display_msg = 1, false) END AS with_messages,
       CASE WHEN verdict = 'bad_script'
            THEN 'Script value ' || coalesce(script, 0) || ' is not in configuration' END AS message
FROM (SELECT *, {IS_ACCEPTED} AS ok FROM ({REQUESTS}))
"""

REQUESTS_PER_SCRIPT = """
SELECT coalesce(script, 0)::SMALLINT AS script, count(DISTINCT request_id) AS requests
FROM purge_requests GROUP BY 1
"""

REQUEST_START_TIMES = f"""
SELECT request_id, {format_timestamp_sql("requested_at")} AS start_time FROM ({REQUESTS})
"""

SELECT_KEY_RANGES = f"""
SELECT doc_id, count(*) AS requests, min(request_id) AS first_request_id
FROM doc_master JOIN ({REQUESTS}) ON doc_id BETWEEN min_doc_id AND max_doc_id
GROUP BY doc_id
"""

COUNT_REQUEST_KEYS = f"""
SELECT request_id, count(doc_id) AS total,
       'Total number of documents in range (' || coalesce(min_doc_id::TEXT, '(null)') || ' - '
       || coalesce(max_doc_id::TEXT, '(null)') || ') to delete:   ' || total || ' ' AS message
FROM ({REQUESTS}) LEFT JOIN doc_master ON doc_id BETWEEN min_doc_id AND max_doc_id
GROUP BY request_id, min_doc_id, max_doc_id
"""

_COVERED_DOCUMENTS = f"""
SELECT doc_id, r.* FROM doc_master
JOIN ({ACCEPTED_REQUESTS}) r ON doc_id BETWEEN min_doc_id AND max_doc_id
"""

BATCH_PROGRESS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY doc_id) AS place,
           count(*) OVER (PARTITION BY request_id) AS total
    FROM ({_COVERED_DOCUMENTS})
)
SELECT request_id, (place - 1) // if(script = 2, 1, coalesce(iteration, 100)) AS batch_no,
       count(*) AS documents, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id,
       max(place) AS done, total,
       CASE WHEN display_msg = 1 THEN 'CLEANED ' || done || ' out of ' || total
            || ' document(s) StartTime= ' || {format_timestamp_sql("requested_at")} END AS message
FROM placed GROUP BY request_id, batch_no, total, display_msg, requested_at
"""

PURGE_REQUEST_CONFLICTS = f"""
SELECT f.doc_id, f.request_id,
       bool_or(c.delete_audit = 1) IS TRUE AND f.delete_audit IS DISTINCT FROM 1 AS audit_missed,
       bool_or(c.script = 2) AND f.script != 2 AS stamp_missed
FROM ({FIRST_REQUESTS}) f JOIN ({_COVERED_DOCUMENTS}) c USING (doc_id)
GROUP BY f.doc_id, f.request_id, f.delete_audit, f.script HAVING audit_missed OR stamp_missed
"""

MERGE_REQUEST_RANGES = f"""
WITH ranges AS (
    SELECT *, coalesce(delete_audit = 1, false) AS with_audit
    FROM ({ACCEPTED_REQUESTS}) WHERE min_doc_id <= max_doc_id
), starts AS (
    SELECT DISTINCT script, with_audit, min_doc_id FROM ranges r
    WHERE NOT EXISTS (
        SELECT 1 FROM ranges o WHERE o.script = r.script AND o.with_audit = r.with_audit
        AND o.min_doc_id < r.min_doc_id AND o.max_doc_id::HUGEINT + 1 >= r.min_doc_id)
)
SELECT r.script, r.with_audit, s.min_doc_id, max(r.max_doc_id) AS max_doc_id, count(*) AS requests
FROM ranges r ASOF JOIN starts s
    ON r.script = s.script AND r.with_audit = s.with_audit AND r.min_doc_id >= s.min_doc_id
GROUP BY ALL
"""


def _row_counts_sql(memberships_sql: str) -> str:
    """Build the subqueries that count the rows request ``r`` deletes from each table.

    Documents come from the ``taken`` CTE and group memberships from ``memberships_sql``.
    """
    request_filter = "WHERE t.request_id = r.request_id"
    return f"""
    (SELECT count(*) FROM taken t {request_filter}) AS documents,
    (SELECT count(*) FROM taken t JOIN doc_icd USING (doc_id) {request_filter}) AS icd_rows,
    (SELECT count(*) FROM taken t JOIN doc_cpt USING (doc_id) {request_filter}) AS cpt_rows,
    (SELECT count(*) FROM taken t JOIN doc_cpt USING (doc_id)
     JOIN doc_code_map USING (cpt_code_id) {request_filter}) AS link_rows,
    (SELECT count(*) FROM ({memberships_sql}) t JOIN doc_gsp USING (gsp_id) {request_filter}) AS group_rows,
    (SELECT count(*) FROM taken t JOIN audit_result USING (doc_id)
     {request_filter} AND t.delete_audit = 1) AS audit_rows
    """


_MATCHED_MEMBERSHIPS = """
SELECT request_id, gsp_id FROM taken JOIN doc_gsp USING (doc_id) WHERE replaced_at IS NULL
UNION
SELECT request_id, gsp_id FROM taken JOIN doc_gsp ON taken.doc_id = gsp_group_id
WHERE replaced_at IS NULL
"""

_FIRST_MATCHED_MEMBERSHIPS = f"SELECT min(request_id) AS request_id, gsp_id FROM ({_MATCHED_MEMBERSHIPS}) GROUP BY gsp_id"

PURGE_DRY_RUN = f"""
WITH taken AS ({_COVERED_DOCUMENTS})
SELECT request_id, {_row_counts_sql(_MATCHED_MEMBERSHIPS)} FROM ({ACCEPTED_REQUESTS}) r
"""

PURGE_REQUEST_QUEUE = f"""
WITH taken AS ({FIRST_REQUESTS})
SELECT request_id, {IS_ACCEPTED} AS accepted, {_row_counts_sql(_FIRST_MATCHED_MEMBERSHIPS)},
       (SELECT count(*) FROM taken t JOIN archive_log USING (doc_id)
        WHERE t.request_id = r.request_id AND t.script = 2) AS stamped_rows
FROM ({REQUESTS}) r
"""

MARK_STATUS = f"""
SELECT d.* REPLACE (CASE r.script WHEN 1 THEN -28 WHEN 2 THEN -25 ELSE d.status END AS status)
FROM doc_master d LEFT JOIN ({FIRST_REQUESTS}) r ON r.doc_id = d.doc_id
"""

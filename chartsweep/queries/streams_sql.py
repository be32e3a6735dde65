"""Reference DuckDB SQL for the results of the ``streams`` queries once all input is processed."""

from chartsweep.queries.claims_sql import VALIDATED_LINES
from chartsweep.queries.code_sets_sql import PARSE_CODE_NOTICE
from chartsweep.queries.common_sql import IS_ACCEPTED, covered_documents_sql
from chartsweep.queries.purges_sql import build_purge_sql

STREAM_PURGE_REQUESTS = build_purge_sql(covered_documents_sql(IS_ACCEPTED))

STREAM_LATE_ROW_FILTER = """
SELECT icd_code_id, doc_id,
       CASE WHEN doc_id IN (SELECT doc_id FROM doc_master WHERE status IN (-28, -25)) THEN 'purging'
            WHEN doc_id IN (SELECT doc_id FROM doc_master) THEN 'loaded'
            WHEN doc_id IN (SELECT doc_id FROM archive_log WHERE deleted_date IS NOT NULL)
            THEN 'deleted' ELSE 'unknown' END AS route
FROM doc_icd
"""

STREAM_FAILURE_BURSTS = """
WITH gaps AS (
    SELECT *, action_date - lag(action_date) OVER (
        PARTITION BY script_name, min_doc_id, max_doc_id ORDER BY action_date) AS gap
    FROM failure_log
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (
        PARTITION BY script_name, min_doc_id, max_doc_id ORDER BY action_date) AS burst
    FROM gaps
)
SELECT script_name, min_doc_id, max_doc_id, min(action_date) AS first_failed_at,
       max(action_date) AS last_failed_at, count(*) AS attempts, count(*) >= 5 AS looping
FROM numbered GROUP BY script_name, min_doc_id, max_doc_id, burst
"""

STREAM_CODE_NOTICES = f"""
SELECT diagnosis_code, description, file_name, line_id,
       count(*) OVER (PARTITION BY diagnosis_code) AS announcements,
       diagnosis_code NOT IN (SELECT diagnosis_code FROM diagnosis_codes) AS is_new
FROM ({PARSE_CODE_NOTICE}) QUALIFY line_id = max(line_id) OVER (PARTITION BY diagnosis_code)
"""

STREAM_CLAIM_VALIDATION = f"""
SELECT coded_at::DATE AS coded_day, verdict, count(*) AS claim_lines
FROM ({VALIDATED_LINES}) WHERE coded_at IS NOT NULL GROUP BY ALL
"""

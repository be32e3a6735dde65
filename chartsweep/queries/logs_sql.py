"""DuckDB reference SQL for the queries in ``logs``."""

from chartsweep.queries.common_sql import EXPIRED_IDS, RUN_TIME, seconds_between

LOG_EXPIRED_AS_ARCHIVED = f"""
SELECT * FROM archive_log
UNION ALL SELECT doc_id, {RUN_TIME}, NULL FROM ({EXPIRED_IDS} EXCEPT SELECT doc_id FROM archive_log)
"""

STAMP_DELETED = f"""
SELECT doc_id, archived_at, if(doc_id IN ({EXPIRED_IDS}), {RUN_TIME}, deleted_date) AS deleted_date
FROM archive_log
"""

ARCHIVE_REPAIR_STAMPS = f"""
SELECT * REPLACE (if(finding = 'repaired', {RUN_TIME}, deleted_date) AS deleted_date)
FROM (
    SELECT *, CASE WHEN doc_id IS NULL THEN 'no_id'
                   WHEN doc_id IN (SELECT doc_id FROM doc_master)
                   THEN if(deleted_date IS NULL, 'waiting', 'still_present')
                   ELSE if(deleted_date IS NULL, 'repaired', 'deleted') END AS finding
    FROM archive_log
)
"""

ARCHIVE_BACKLOG = f"""
WITH stays AS (
    SELECT min(archived_at) AS came,
           if(max(deleted_date) IS NULL, NULL, greatest(max(deleted_date), came)) AS went
    FROM archive_log WHERE doc_id IS NOT NULL AND archived_at IS NOT NULL GROUP BY doc_id
), days AS (
    SELECT came::DATE AS log_day FROM stays UNION SELECT went::DATE FROM stays
)
SELECT log_day, count(*) FILTER (came::DATE = log_day) AS entered,
       count(*) FILTER (went::DATE = log_day) AS exited,
       count(*) FILTER (went IS NULL OR went::DATE > log_day) AS backlog,
       max({seconds_between("came", "went")}) FILTER (went::DATE = log_day) AS longest_wait_seconds
FROM days JOIN stays ON came::DATE <= log_day GROUP BY log_day
"""

FINISHED_WAITS = f"""
SELECT *, {seconds_between("archived_at", "deleted_date")} AS wait_seconds
FROM archive_log WHERE deleted_date IS NOT NULL
"""

OPEN_WAITS = f"""
SELECT doc_id, {RUN_TIME} AS checked_at, {seconds_between("archived_at", RUN_TIME)} AS wait_seconds
FROM archive_log WHERE deleted_date IS NULL
"""

LOG_MARKED_AS_FAILED = f"""
SELECT * FROM failure_log
UNION ALL
SELECT if(status = -28, 'Normal', 'Archive'), count(*), min(doc_id), max(doc_id), {RUN_TIME}, 0,
       'Left marked by an earlier purge'
FROM (SELECT doc_id, status,
             count(*) FILTER (status = -28) OVER by_id AS normal_so_far,
             count(*) FILTER (status IS DISTINCT FROM -28) OVER by_id AS others_so_far
      FROM doc_master WINDOW by_id AS (ORDER BY doc_id))
WHERE status IN (-28, -25) GROUP BY status, others_so_far, (normal_so_far - 1) // 100
"""

FAILURE_MESSAGES = """
SELECT action_date, 'Error deleting MinDocID = ' || min_doc_id || ' - MaxDocID = ' || max_doc_id
                    || '.  Error message - ' || info_message AS message
FROM failure_log
"""

FAILED_BATCH_STATUS = """
WITH batches AS (
    SELECT script_name, min_doc_id, max_doc_id, count(*) AS attempts,
           sum(coalesce(duration, 0))::BIGINT AS seconds_lost, max(action_date) AS last_failed_at,
           first(info_message ORDER BY action_date DESC, info_message DESC) AS last_message
    FROM failure_log GROUP BY ALL
)
SELECT batches.*, count(doc_id) AS documents_left,
       count(*) FILTER (status IN (-28, -25)) AS documents_marked, count(doc_id) > 0 AS needs_retry
FROM batches LEFT JOIN doc_master ON doc_id BETWEEN min_doc_id AND max_doc_id GROUP BY ALL
"""

FAILURE_DURATION_FIT = """
WITH timed AS (SELECT * FROM failure_log WHERE duration IS NOT NULL),
lines AS (
    SELECT script_name, count(DISTINCT document_count) > 1 AS varies,
           if(varies, regr_intercept(duration, document_count), avg(duration)) AS base,
           if(varies, regr_slope(duration, document_count), NULL) AS slope
    FROM timed GROUP BY script_name
)
SELECT script_name, count(*) AS attempts, base AS base_seconds, slope AS seconds_per_document,
       sqrt(avg(pow(duration - base - coalesce(slope, 0) * document_count, 2))) AS rmse
FROM timed JOIN lines USING (script_name) GROUP BY ALL
"""

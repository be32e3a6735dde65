"""Reference DuckDB SQL for the expected results of the ``recovery`` queries."""

from chartsweep.queries.common_sql import EXPIRED_IDS
from chartsweep.queries.purges_sql import build_purge_sql, build_archive_purge_sql

PURGE_FINISH_MARKED = build_archive_purge_sql(
    "SELECT doc_id FROM doc_master WHERE status IN (-28, -25)",
    stamped="SELECT doc_id FROM doc_master WHERE status = -25",
)

_PURGED_AFTER_RESTORE = f"{EXPIRED_IDS} AND case_set IS DISTINCT FROM 'imaging-2019'"

PURGE_RESTORE = f"""
SELECT table_name, purged.rows_deleted, restored.rows_after - purged.rows_after AS rows_restored,
       restored.rows_after, restored.id_sum
FROM ({build_purge_sql(EXPIRED_IDS)}) purged JOIN ({build_purge_sql(_PURGED_AFTER_RESTORE)}) restored USING (table_name)
"""

PURGE_RESUME = f"""
SELECT *, (SELECT count(*) - count(*) // 2 FROM ({EXPIRED_IDS})) AS resumed_documents
FROM ({build_purge_sql(EXPIRED_IDS)})
"""

PURGE_LOG_FAILURE = f"""
SELECT * FROM failure_log
UNION ALL
SELECT 'Normal', count(*), min(doc_id), max(doc_id), TIMESTAMP '2023-01-01 02:44:15.1', 1,
       'Write refused'
FROM ({EXPIRED_IDS} ORDER BY doc_id LIMIT 100) HAVING count(*) > 0
"""

PURGE_RUN_JOURNAL = f"""
WITH batch AS (SELECT count(*) AS n, min(doc_id) AS lo, max(doc_id) AS hi FROM ({EXPIRED_IDS}))
SELECT 'started' AS event, 'doc_master' AS table_name, n AS row_count, NULL::VARCHAR AS message
FROM batch
UNION ALL
SELECT 'table_done', table_name, rows_deleted, NULL FROM ({build_purge_sql(EXPIRED_IDS)}), batch WHERE n > 0
UNION ALL
SELECT 'failed', 'doc_gsp', n, 'Error deleting MinDocID = ' || lo || ' - MaxDocID = ' || hi
                               || '.  Error message - doc_gsp: Write refused'
FROM batch WHERE n > 0
UNION ALL
SELECT 'finished', 'doc_master', n, 'CLEANED ' || n || ' out of ' || n || ' document(s) ' FROM batch
"""

WRITE_TABLE_VERSIONS = " UNION ALL ".join(
    f"""
    SELECT {version} AS version_no, '{table}' AS table_name, count(*) AS row_count,
           coalesce(sum(#1), 0)::DECIMAL(38, 0) AS id_sum, {version} = 2 AS is_current
    FROM {table} t WHERE NOT EXISTS (
        SELECT 1 FROM doc_master d WHERE d.doc_id = t.doc_id AND d.discharge_date < {cutoff})
    """
    for version, cutoff in enumerate(("NULL", "DATE '2020-01-01'", "DATE '2021-01-01'"))
    for table in ("doc_master", "doc_icd", "doc_cpt")
)

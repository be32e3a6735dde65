"""Reference DuckDB SQL for the ``storage`` queries that have exact expected results."""

from chartsweep.queries.common_sql import EXPIRED_IDS, build_delete_conditions
from chartsweep.queries.purges_sql import build_purge_sql

RETIRE_PURGED_FILES = (
    f"SELECT *, rows_after AS rows_on_storage FROM ({build_purge_sql(EXPIRED_IDS)})"
)

PURGE_CATALOG_TABLES = f"""
SELECT *, rows_deleted + rows_after AS view_rows_before, rows_after AS view_rows_after
FROM ({build_purge_sql(EXPIRED_IDS)})
"""

_OWNER_ID_EXPRS = {
    "doc_code_map": "(SELECT doc_id FROM doc_cpt WHERE cpt_code_id = t.cpt_code_id)",
    "doc_gsp": "NULL",
}
_FIRST_PURGE_CONDITIONS = build_delete_conditions("SELECT cut FROM cuts WHERE k = 8")
_SECOND_PURGE_CONDITIONS = build_delete_conditions(
    "SELECT doc_id FROM doc_master WHERE doc_id % 100 = 0"
)
_FLAGGED_ROWS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, #1 AS id, {_OWNER_ID_EXPRS.get(table, "doc_id")} AS owner,
           CASE WHEN {_FIRST_PURGE_CONDITIONS[table]} THEN 1 WHEN {_SECOND_PURGE_CONDITIONS[table]} THEN 2 ELSE 0 END AS purged_by
    FROM {table} t
    """ for table in _FIRST_PURGE_CONDITIONS)

PURGE_ID_FOLDERS = f"""
WITH placed AS (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS place, count(*) OVER () AS n
    FROM doc_master),
cuts AS (SELECT k, doc_id AS cut FROM placed, range(1, 16) r(k) WHERE place = ceil(k * n / 16)),
ranged AS (
    SELECT *, if(owner IS NULL, -1, (SELECT count(*) FROM cuts WHERE cut < owner))::INT AS range_no
    FROM ({_FLAGGED_ROWS}))
SELECT table_name, range_no, count(*) FILTER (purged_by = 1) AS deleted_first,
       count(*) FILTER (purged_by = 2) AS deleted_second,
       count(*) FILTER (purged_by = 0) AS rows_after,
       coalesce(sum(id) FILTER (purged_by = 0), 0)::DECIMAL(38, 0) AS id_sum
FROM ranged GROUP BY table_name, range_no
"""

"""DuckDB reference SQL for the exact (non-approximate) queries in ``integrity``."""

from chartsweep.queries.common_sql import summary

_FOREIGN_KEYS = {
    "doc_icd.doc_id": "doc_master.doc_id",
    "doc_cpt.doc_id": "doc_master.doc_id",
    "doc_gsp.doc_id": "doc_master.doc_id",
    "doc_gsp.gsp_group_id": "doc_master.doc_id",
    "audit_result.doc_id": "doc_master.doc_id",
    "doc_icd.cpt_code_id": "doc_cpt.cpt_code_id",
    "doc_code_map.cpt_code_id": "doc_cpt.cpt_code_id",
    "doc_code_map.icd_code_id": "doc_icd.icd_code_id",
    "audit_result.audit_id": "audit_batch.audit_id",
}

_OTHER_ID_COLUMNS = (
    "doc_gsp.gsp_id",
    "audit_batch.batch_params_id",
    "archive_log.doc_id",
)


def _values(column: str) -> str:
    return f"SELECT {column} AS id FROM {column.split('.')[0]}"


def _orphan_condition(
    column: str, parent_ids: str = "SELECT doc_id FROM doc_master"
) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN ({parent_ids}))"


ORPHAN_REPORT = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_column, count(*) AS total_rows, count(*) - count(id) AS null_rows,
           count(*) FILTER (dangles) AS orphan_rows,
           count(DISTINCT id) FILTER (dangles) AS orphan_ids
    FROM (SELECT id, {_orphan_condition("id", _values(parent))} AS dangles FROM ({_values(child)}))
    """ for child, parent in _FOREIGN_KEYS.items())

_RETAINED_PROCEDURES = (
    f"SELECT cpt_code_id FROM doc_cpt WHERE NOT {_orphan_condition('doc_id')}"
)
_RETAINED_DIAGNOSES = (
    f"SELECT icd_code_id FROM doc_icd WHERE NOT {_orphan_condition('doc_id')}"
)

ORPHAN_SWEEP = summary(
    {
        "doc_icd": _orphan_condition("doc_id"),
        "doc_cpt": _orphan_condition("doc_id"),
        "doc_code_map": f"""{_orphan_condition("cpt_code_id", _RETAINED_PROCEDURES)}
            OR {_orphan_condition("icd_code_id", _RETAINED_DIAGNOSES)}""",
        "doc_gsp": f"""gsp_id NOT IN (SELECT gsp_id FROM doc_gsp WHERE replaced_at IS NULL)
            OR gsp_id IN (SELECT gsp_id FROM doc_gsp WHERE replaced_at IS NULL
                          AND ({_orphan_condition("doc_id")} OR {_orphan_condition("gsp_group_id")}))""",
    }
)

DISCOVER_RELATIONSHIPS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_column, '{parent}' AS parent_column,
           count(DISTINCT id) AS child_values,
           count(DISTINCT id) FILTER (id IN ({_values(parent)})) AS matched_values,
           matched_values > 0 AND matched_values >= child_values / 2 AS proposed
    FROM ({_values(child)})
    """
    for child in (*_FOREIGN_KEYS, *_OTHER_ID_COLUMNS)
    for parent in sorted(set(_FOREIGN_KEYS.values()))
)

PURGE_VERIFY = """
WITH deleted AS (
    SELECT doc_id, max(deleted_date) AS deleted_date FROM archive_log
    WHERE deleted_date IS NOT NULL GROUP BY doc_id
), all_rows AS (
    SELECT doc_id, 'doc_master' AS table_name FROM doc_master
    UNION ALL SELECT doc_id, 'doc_icd' FROM doc_icd
    UNION ALL SELECT doc_id, 'doc_cpt' FROM doc_cpt
    UNION ALL SELECT doc_id, 'audit_result' FROM audit_result
    UNION ALL SELECT doc_id, 'doc_code_map' FROM doc_code_map JOIN doc_cpt USING (cpt_code_id)
    UNION ALL SELECT doc_id, 'doc_gsp' FROM doc_gsp
    UNION ALL SELECT gsp_group_id, 'doc_gsp' FROM doc_gsp WHERE gsp_group_id IS DISTINCT FROM doc_id
)
SELECT doc_id, table_name, count(*) AS rows_left, deleted_date
FROM all_rows JOIN deleted USING (doc_id) GROUP BY ALL
"""

_IS_ORPHANED = "doc_id IS NOT NULL AND doc_id NOT IN (SELECT doc_id FROM doc_master)"


def _unused_condition(key: str, child_table: str, child_delete_condition: str) -> str:
    return f"""created_at < TIMESTAMP '2022-12-01' AND {key} NOT IN (
        SELECT {key} FROM {child_table} WHERE {key} IS NOT NULL AND ({child_delete_condition}) IS NOT TRUE)"""


_EMPTY_AUDIT = _unused_condition("audit_id", "audit_result", _IS_ORPHANED)

SWEEP_UNUSED_AUDITS = summary(
    {
        "audit_result": _IS_ORPHANED,
        "audit_batch": _EMPTY_AUDIT,
        "audit_params": _unused_condition(
            "batch_params_id", "audit_batch", _EMPTY_AUDIT
        ),
    }
)

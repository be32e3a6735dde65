"""DuckDB reference SQL for the queries in ``deletes``."""

from chartsweep.queries.common_sql import EXPIRED_IDS

_PURGED_PROCEDURE = f"""EXISTS (
    SELECT 1 FROM doc_cpt c WHERE c.cpt_code_id = t.cpt_code_id AND c.doc_id IN ({EXPIRED_IDS}))"""

_PURGED_DIAGNOSIS = f"""EXISTS (
    SELECT 1 FROM doc_icd i WHERE i.icd_code_id = t.icd_code_id AND i.doc_id IN ({EXPIRED_IDS}))"""

# Predicates shared with other modules. They expect the target table to be aliased as ``t``.
IS_PURGED_PAIR = f"""EXISTS (
    SELECT 1 FROM doc_cpt c, doc_icd i
    WHERE c.cpt_code_id = t.cpt_code_id AND i.icd_code_id = t.icd_code_id
    AND c.doc_id = i.doc_id AND c.doc_id IN ({EXPIRED_IDS}))"""

IS_PURGED_AND_GUARDED = f"""(
    t.doc_id IN ({EXPIRED_IDS}) AND t.cpt_code_id IN (SELECT cpt_code_id FROM doc_cpt))"""

_AFFECTED_AUDITS = f"SELECT audit_id FROM audit_result WHERE doc_id IN ({EXPIRED_IDS})"

EMPTIED_AUDITS = f"""
{_AFFECTED_AUDITS} EXCEPT SELECT audit_id FROM audit_result WHERE (doc_id IN ({EXPIRED_IDS})) IS NOT TRUE
"""

DELETE_BY_KEY = f"SELECT * FROM doc_icd WHERE (doc_id IN ({EXPIRED_IDS})) IS NOT TRUE"

DELETE_VIA_PARENT = f"SELECT * FROM doc_code_map t WHERE NOT {_PURGED_PROCEDURE}"

DELETE_VIA_PAIR = f"SELECT * FROM doc_code_map t WHERE NOT {IS_PURGED_PAIR}"

DELETE_VIA_ANY = f"""
SELECT * FROM doc_code_map t WHERE NOT ({_PURGED_PROCEDURE} OR {_PURGED_DIAGNOSIS})
"""

DELETE_GUARDED = f"SELECT * FROM doc_icd t WHERE {IS_PURGED_AND_GUARDED} IS NOT TRUE"

DELETE_GUARDED_TWICE = f"""
SELECT * FROM doc_cpt
WHERE (doc_id IN ({EXPIRED_IDS}) AND doc_id IN (SELECT doc_id FROM doc_icd)
       AND doc_id IN (SELECT doc_id FROM archive_log)) IS NOT TRUE
"""

DELETE_VIA_COMPOSITE = f"""
SELECT * FROM doc_icd t WHERE NOT EXISTS (
    SELECT 1 FROM doc_cpt c
    WHERE c.cpt_code_id = t.cpt_code_id AND c.doc_id = t.doc_id AND c.doc_id IN ({EXPIRED_IDS}))
"""

DELETE_OWNER = f"""
SELECT 'keep' AS policy, * FROM audit_batch
UNION ALL SELECT 'any', * FROM audit_batch WHERE (audit_id IN ({_AFFECTED_AUDITS})) IS NOT TRUE
UNION ALL SELECT 'orphaned', * FROM audit_batch WHERE (audit_id IN ({EMPTIED_AUDITS})) IS NOT TRUE
"""

DELETE_OWNER_PARAMS = f"""
WITH audits AS (SELECT * FROM audit_batch WHERE batch_params_id IS NOT NULL)
SELECT DISTINCT 'keep' AS policy, batch_params_id FROM audits
UNION ALL SELECT 'any', batch_params_id FROM audits
          GROUP BY batch_params_id HAVING NOT bool_or((audit_id IN ({_AFFECTED_AUDITS})) IS TRUE)
UNION ALL SELECT DISTINCT 'orphaned', batch_params_id FROM audits
          WHERE (audit_id IN ({EMPTIED_AUDITS})) IS NOT TRUE
"""

EXPAND_GROUP_KEYS = f"""
SELECT DISTINCT gsp_id FROM doc_gsp
WHERE replaced_at IS NULL AND (doc_id IN ({EXPIRED_IDS}) OR gsp_group_id IN ({EXPIRED_IDS}))
"""

DELETE_GROUP_MEMBERS = (
    f"SELECT * FROM doc_gsp WHERE gsp_id NOT IN ({EXPAND_GROUP_KEYS})"
)

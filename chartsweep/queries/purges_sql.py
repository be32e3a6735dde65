"""DuckDB reference SQL for the queries in ``purges``."""

from chartsweep.queries.common_sql import (
    EXPIRED_IDS,
    IS_ACCEPTED,
    SECOND_QUARTILE_IDS,
    covered_documents_sql,
    build_delete_conditions,
    summary,
)
from chartsweep.queries.deletes_sql import (
    EMPTIED_AUDITS,
    IS_PURGED_AND_GUARDED,
    IS_PURGED_PAIR,
)

_PURGED = "SELECT doc_id FROM purged"


def build_purge_sql(doc_ids_sql: str, **extra_conditions: str) -> str:
    """Build the summary query for purging the documents selected by ``doc_ids_sql``.

    The summary covers the core tables and any tables named in ``extra_conditions``.
    """
    conditions = {**build_delete_conditions(_PURGED), **extra_conditions}
    return f"WITH purged AS ({doc_ids_sql}) {summary(conditions)}"


def build_archive_purge_sql(doc_ids_sql: str, stamped: str) -> str:
    """Build the summary query for a purge that also updates the archive log.

    ``stamped`` selects the documents whose log rows receive a deletion timestamp.
    """
    return f"""
    SELECT *, (SELECT count(*) FROM archive_log
               WHERE table_name = 'archive_log' AND doc_id IN ({stamped})) AS rows_stamped
    FROM ({build_purge_sql(doc_ids_sql, archive_log="false")})
    """


PURGE_RANGE = build_purge_sql(SECOND_QUARTILE_IDS)

PURGE_ONE = build_purge_sql("""
SELECT doc_id FROM doc_master LEFT JOIN doc_icd USING (doc_id)
GROUP BY doc_id ORDER BY count(icd_code_id) DESC, doc_id LIMIT 1
""")

PURGE_KEYS = build_purge_sql("""
SELECT doc_id FROM doc_master INTERSECT SELECT doc_id FROM archive_log WHERE deleted_date IS NULL
""")

PURGE_WITH_AUDIT = build_purge_sql(
    covered_documents_sql(f"script = 1 AND delete_audit = 1 AND {IS_ACCEPTED}"),
    audit_result=f"doc_id IN ({_PURGED})",
    audit_batch="false",
)

PURGE_ARCHIVE = build_archive_purge_sql(
    covered_documents_sql("script = 2"), stamped=covered_documents_sql("script = 2")
)

PURGE_DECLARED_RULES = summary(
    {
        "doc_master": f"doc_id IN ({EXPIRED_IDS})",
        "doc_cpt": f"doc_id IN ({EXPIRED_IDS})",
        "audit_result": f"doc_id IN ({EXPIRED_IDS})",
        "doc_icd": IS_PURGED_AND_GUARDED,
        "doc_code_map": IS_PURGED_PAIR,
        "audit_batch": f"audit_id IN ({EMPTIED_AUDITS})",
    }
)

_CUSTOMERS_IN_DEBT = "SELECT c_custkey FROM customer WHERE c_acctbal < 0"

PURGE_CUSTOMERS = summary(
    {
        "customer": f"c_custkey IN ({_CUSTOMERS_IN_DEBT})",
        "orders": f"o_custkey IN ({_CUSTOMERS_IN_DEBT})",
        "lineitem": f"""l_orderkey IN (
            SELECT o_orderkey FROM orders WHERE o_custkey IN ({_CUSTOMERS_IN_DEBT}))""",
        "events": f"user_id IN ({_CUSTOMERS_IN_DEBT})",
    }
)

PURGE_RETENTION_MONTHS = """
WITH all_rows AS (
    SELECT 'doc_master' AS table_name, doc_id FROM doc_master
    UNION ALL SELECT 'doc_icd', doc_id FROM doc_icd
    UNION ALL SELECT 'doc_cpt', doc_id FROM doc_cpt
)
SELECT table_name, coalesce(strftime(received_at, '%Y-%m'), 'none') AS received_month,
       count(*) AS rows_before,
       count(*) FILTER ((received_at < TIMESTAMP '2020-02-15') IS NOT TRUE) AS rows_after,
       CASE rows_after WHEN 0 THEN 'dropped' WHEN rows_before THEN 'kept'
            ELSE 'rewritten' END AS action
FROM all_rows LEFT JOIN doc_master USING (doc_id) GROUP BY 1, 2
"""

WRITE_SURVIVORS = build_purge_sql(EXPIRED_IDS)

_CASE_SET_DOCUMENTS = (
    "SELECT doc_id FROM doc_master WHERE lower(trim(case_set, ' ')) = 'urgent-2021'"
)

EXTRACT_CASE_SET = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_copied,
           coalesce(sum(#1), 0)::DECIMAL(38, 0) AS id_sum
    FROM {table} WHERE {condition}
    """ for table, condition in build_delete_conditions(_CASE_SET_DOCUMENTS).items())

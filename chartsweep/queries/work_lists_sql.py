"""Reference DuckDB SQL for the expected results of the ``work_lists`` queries."""

from chartsweep.queries.common_sql import EXPIRED_IDS, SECOND_QUARTILE_IDS

_LARGE_WORK_LIST = (
    "SELECT doc_id FROM doc_master WHERE discharge_date < DATE '2022-01-01'"
)

DOCUMENT_STATUSES = "SELECT doc_id, status FROM doc_master"

SELECT_KEY_RANGE = SECOND_QUARTILE_IDS

COUNT_KEYS = f"SELECT count(*) AS total FROM ({EXPIRED_IDS})"

MATERIALIZE_KEYS = """
SELECT DISTINCT doc_id FROM archive_log WHERE deleted_date IS NULL AND doc_id IS NOT NULL
"""

DRAIN_KEYS = f"{EXPIRED_IDS} EXCEPT SELECT doc_id FROM archive_log WHERE deleted_date IS NOT NULL"

NEXT_BATCH = f"""
SELECT doc_id, (row_number() OVER (ORDER BY doc_id))::INT AS place, count(*) OVER () AS pending
FROM ({DRAIN_KEYS}) QUALIFY place <= 100
"""

ASSIGN_BATCHES = f"""
SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1) // 100 AS batch_no FROM ({_LARGE_WORK_LIST})
"""

BATCH_BOUNDS = f"""
SELECT batch_no, count(*) AS documents, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM ({ASSIGN_BATCHES}) GROUP BY batch_no
"""

BALANCED_BATCHES = f"""
WITH weighted AS (
    SELECT doc_id, 1 + (SELECT count(*) FROM doc_icd i WHERE i.doc_id = d.doc_id)
                     + (SELECT count(*) FROM doc_cpt c WHERE c.doc_id = d.doc_id) AS weight
    FROM ({_LARGE_WORK_LIST}) d
), batched AS (
    SELECT *, ((sum(weight) OVER (ORDER BY doc_id) - weight) // 1000)::BIGINT AS batch_no
    FROM weighted
)
SELECT batch_no, count(*) AS documents, sum(weight)::BIGINT AS row_count,
       min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM batched GROUP BY batch_no
"""

KEYS_TO_RANGES = f"""
WITH placed AS (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS place FROM doc_master
), listed AS (
    SELECT doc_id, place - row_number() OVER (ORDER BY doc_id) AS run
    FROM placed WHERE doc_id IN ({MATERIALIZE_KEYS})
)
SELECT min(doc_id) AS min_doc_id, max(doc_id) AS max_doc_id, count(*) AS documents
FROM listed GROUP BY run
"""

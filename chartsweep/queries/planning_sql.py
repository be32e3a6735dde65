"""DuckDB reference SQL for the exact (non-approximate) queries in ``planning``."""

from chartsweep.queries.common_sql import EXPIRED_IDS
from chartsweep.queries.deletes_sql import (
    DELETE_BY_KEY,
    DELETE_VIA_PARENT,
    EXPAND_GROUP_KEYS,
)

HEAVIEST_DOCUMENTS = """
WITH counted AS (
    SELECT doc_id,
           (SELECT count(*) FROM doc_icd t WHERE t.doc_id = d.doc_id) AS icd_rows,
           (SELECT count(*) FROM doc_cpt t WHERE t.doc_id = d.doc_id) AS cpt_rows,
           (SELECT count(*) FROM doc_cpt t JOIN doc_code_map USING (cpt_code_id)
            WHERE t.doc_id = d.doc_id) AS link_rows,
           (SELECT count(*) FROM audit_result t WHERE t.doc_id = d.doc_id) AS audit_rows
    FROM doc_master d
)
SELECT doc_id, (row_number() OVER (ORDER BY total_rows DESC, doc_id))::INT AS place,
       icd_rows, cpt_rows, link_rows, audit_rows, total_rows
FROM (SELECT *, icd_rows + cpt_rows + link_rows + audit_rows AS total_rows FROM counted)
QUALIFY place <= 100
"""

PURGE_NEW_ORPHANS = f"""
WITH pointers AS (
    SELECT 'doc_icd.cpt_code_id' AS child_column, cpt_code_id AS parent_id,
           doc_cpt.doc_id AS purged_doc_id
    FROM ({DELETE_BY_KEY}) JOIN doc_cpt USING (cpt_code_id)
    UNION ALL
    SELECT 'doc_code_map.icd_code_id', icd_code_id, doc_id
    FROM ({DELETE_VIA_PARENT}) JOIN doc_icd USING (icd_code_id)
    UNION ALL
    SELECT 'audit_result.doc_id', doc_id, doc_id FROM audit_result
)
SELECT *, count(*) AS orphan_rows FROM pointers WHERE purged_doc_id IN ({EXPIRED_IDS}) GROUP BY ALL
"""

GUARD_BATCH_LEFTOVERS = f"""
WITH placed AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS place FROM ({EXPIRED_IDS})),
guarded AS (
    SELECT unnest([1, 100, 1000]) AS batch_size, i.icd_code_id, i.doc_id, own.place,
           guard.place AS guard_place
    FROM doc_icd i JOIN doc_cpt c USING (cpt_code_id)
    JOIN placed own ON own.doc_id = i.doc_id JOIN placed guard ON guard.doc_id = c.doc_id
)
SELECT batch_size, icd_code_id, doc_id, place // batch_size AS batch_no,
       guard_place // batch_size AS guard_batch_no
FROM guarded WHERE guard_batch_no < batch_no
"""

PURGE_GROUP_COLLATERAL = f"""
SELECT doc_id, count(DISTINCT gsp_id) FILTER (hit) AS memberships_lost,
       count(DISTINCT gsp_id) FILTER (NOT hit) AS memberships_kept
FROM (SELECT *, gsp_id IN ({EXPAND_GROUP_KEYS}) AS hit FROM doc_gsp WHERE replaced_at IS NULL)
WHERE doc_id IN (SELECT doc_id FROM doc_master EXCEPT {EXPIRED_IDS})
GROUP BY doc_id HAVING memberships_lost > 0
"""

_GROUP_EDGES = """
SELECT DISTINCT gsp_group_id AS leader, doc_id AS member FROM doc_gsp
WHERE replaced_at IS NULL AND doc_id IN (SELECT doc_id FROM doc_master)
AND gsp_group_id IN (SELECT doc_id FROM doc_master)
"""

PURGE_GROUP_CLOSURE = f"""
WITH RECURSIVE ties AS ({_GROUP_EDGES}),
reached (doc_id, depth, origin_doc_id) USING KEY (doc_id) AS (
    SELECT doc_id, 0, doc_id FROM ({EXPIRED_IDS})
    UNION ALL
    SELECT member, min(depth) + 1, min(origin_doc_id) FROM reached JOIN ties ON leader = doc_id
    WHERE member NOT IN (SELECT doc_id FROM recurring.reached) GROUP BY member
)
SELECT * FROM reached
"""

GROUP_COMPONENTS = f"""
WITH RECURSIVE ties AS ({_GROUP_EDGES}),
both_ways AS (SELECT leader AS a, member AS b FROM ties UNION SELECT member, leader FROM ties),
clusters (doc_id, cluster_id) USING KEY (doc_id) AS (
    SELECT doc_id, doc_id FROM doc_master
    UNION ALL
    SELECT b, min(news.cluster_id) FROM clusters news JOIN both_ways ON a = news.doc_id
    JOIN recurring.clusters known ON known.doc_id = b
    WHERE news.cluster_id < known.cluster_id GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""

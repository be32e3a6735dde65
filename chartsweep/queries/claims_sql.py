"""DuckDB reference SQL for the exact (non-approximate) queries in ``claims``."""

from chartsweep.queries.code_sets_sql import (
    ACTIVE_CODES,
    DESCRIPTION,
    NEW_CODES,
    in_effect_on,
)

_DATED_LINES = (
    "SELECT doc_icd.*, discharge_date FROM doc_icd LEFT JOIN doc_master USING (doc_id)"
)

VALIDATED_LINES = f"""
SELECT *, CASE WHEN discharge_date IS NULL THEN 'no_date'
               WHEN NOT EXISTS (SELECT 1 FROM diagnosis_codes c
                                WHERE c.diagnosis_code = l.diagnosis_code) THEN 'unknown'
               WHEN EXISTS (SELECT 1 FROM diagnosis_codes c
                            WHERE c.diagnosis_code = l.diagnosis_code
                            AND {in_effect_on("discharge_date")}) THEN 'valid'
               ELSE 'not_in_effect' END AS verdict
FROM ({_DATED_LINES}) l
"""

VALIDATE_CODES_ASOF = f"""
SELECT icd_code_id, diagnosis_code, discharge_date, verdict FROM ({VALIDATED_LINES})
"""

DESCRIBE_DIAGNOSES = f"""
SELECT icd_code_id, l.diagnosis_code, start_date, description
FROM ({_DATED_LINES}) l
LEFT JOIN (SELECT *, {DESCRIPTION} AS description FROM diagnosis_codes) c
    ON c.diagnosis_code = l.diagnosis_code AND {in_effect_on("discharge_date")}
QUALIFY row_number() OVER (PARTITION BY icd_code_id ORDER BY start_date DESC, description DESC) = 1
"""

CLAIM_EDITS = f"""
SELECT d.doc_id, count(icd_code_id) AS claim_lines, count(*) FILTER (bad) AS bad_lines,
       coalesce(list_sort(list_distinct(list(diagnosis_code) FILTER (bad))), []) AS bad_codes,
       CASE WHEN claim_lines = 0 THEN 'uncoded'
            WHEN first(bad ORDER BY seq_no NULLS LAST, icd_code_id) THEN 'bad_main'
            WHEN bad_lines > 0 THEN 'bad_other' ELSE 'accepted' END AS outcome
FROM doc_master d
LEFT JOIN (SELECT *, verdict != 'valid' AS bad FROM ({VALIDATED_LINES})) l ON l.doc_id = d.doc_id
WHERE d.discharge_date IS NOT NULL GROUP BY d.doc_id
"""

RELEASE_IMPACT = f"""
SELECT diagnosis_code,
       count(*) FILTER (discharge_date < '2022-01-21') AS lines_before,
       count(*) FILTER (discharge_date BETWEEN '2022-01-21' AND '2022-03-31') AS lines_early,
       count(*) FILTER (discharge_date >= '2022-04-01') AS lines_valid,
       count(icd_code_id) FILTER (discharge_date IS NULL) AS lines_undated
FROM ({NEW_CODES}) LEFT JOIN ({_DATED_LINES}) USING (diagnosis_code) GROUP BY diagnosis_code
"""

_DISTINCT_ACTIVE_CODES = f"SELECT DISTINCT diagnosis_code FROM ({ACTIVE_CODES})"

_USAGE_AGGREGATES = f"""
count(DISTINCT diagnosis_code) AS codes, count(*) FILTER (icd_code_id IS NULL) AS unused_codes,
count(icd_code_id) AS claim_lines, count(DISTINCT doc_id) AS documents
FROM ({_DISTINCT_ACTIVE_CODES}) LEFT JOIN doc_icd USING (diagnosis_code)
"""

CODE_USAGE_ROLLUP = f"""
SELECT 'category' AS grain, left(diagnosis_code, 3) AS prefix, {_USAGE_AGGREGATES} GROUP BY 2
UNION ALL SELECT 'chapter', left(diagnosis_code, 1), {_USAGE_AGGREGATES} GROUP BY 2
UNION ALL SELECT 'all', '', {_USAGE_AGGREGATES}
"""

_NORMALIZED_CODE = "upper(regexp_replace(diagnosis_code, '[^A-Za-z0-9]', '', 'g'))"

UNKNOWN_CODE_SUGGESTIONS = f"""
WITH unknown AS (
    SELECT diagnosis_code, {_NORMALIZED_CODE} AS bare, count(*) AS claim_lines FROM doc_icd
    WHERE diagnosis_code IS NOT NULL
    AND diagnosis_code NOT IN (SELECT diagnosis_code FROM diagnosis_codes) GROUP BY ALL
), nearest AS (
    SELECT u.diagnosis_code, a.candidate, levenshtein(u.bare, a.bare)::INT AS edits
    FROM unknown u, (SELECT diagnosis_code AS candidate, {_NORMALIZED_CODE} AS bare FROM ({_DISTINCT_ACTIVE_CODES})) a
    WHERE edits <= 1 QUALIFY rank() OVER (PARTITION BY u.diagnosis_code ORDER BY edits) = 1
)
SELECT diagnosis_code, claim_lines, min(candidate) AS suggestion, min(edits) AS distance,
       count(candidate) AS ties
FROM unknown LEFT JOIN nearest USING (diagnosis_code) GROUP BY ALL
"""

"""DuckDB reference SQL for the exact (non-approximate) queries in ``code_sets``."""

IS_ACTIVE = "termination_date IS NULL AND invalid = 0"
DESCRIPTION = "coalesce(long_desc, short_desc, '')"

_WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(160)"


def in_effect_on(as_of_date: str) -> str:
    """Return a SQL predicate matching the lookup rows in effect on ``as_of_date``."""
    return f"""invalid = 0 AND start_date <= {as_of_date}
        AND (termination_date IS NULL OR termination_date > {as_of_date})"""


def _unicode_upper_sql(text: str) -> str:
    """Return SQL that uppercases ``text`` and expands sharp s to SS, as full Unicode casing does.

    DuckDB's ``upper`` only maps characters one to one.
    """
    return f"upper(replace({text}, 'ß', 'SS'))"


ACTIVE_CODES = f"SELECT * FROM diagnosis_codes WHERE {IS_ACTIVE}"

CODE_PERIOD_CONFLICTS = """
WITH periods AS MATERIALIZED (
    SELECT row_number() OVER () AS id, diagnosis_code, start_date AS starts,
           coalesce(termination_date, DATE 'infinity') AS ends,
           coalesce(starts < ends, false) AS usable
    FROM diagnosis_codes WHERE invalid = 0
), overlapping AS (
    SELECT p.id FROM periods p JOIN periods o USING (diagnosis_code)
    WHERE p.usable AND o.usable AND p.id != o.id AND p.starts < o.ends AND o.starts < p.ends
), gaps AS (
    SELECT diagnosis_code, p.starts - max(o.ends) AS days
    FROM periods p JOIN periods o USING (diagnosis_code)
    WHERE p.usable AND o.usable AND o.starts < p.starts
    GROUP BY diagnosis_code, p.starts HAVING max(o.ends) < p.starts
), counted AS (
    SELECT diagnosis_code, count(*) AS row_count, count(*) FILTER (NOT usable) AS unusable_rows,
           count(*) FILTER (id IN (SELECT id FROM overlapping)) AS overlapping_rows,
           (SELECT coalesce(sum(days), 0)::BIGINT FROM gaps g
            WHERE g.diagnosis_code = p.diagnosis_code) AS gap_days
    FROM periods p GROUP BY diagnosis_code
)
SELECT * FROM counted WHERE unusable_rows + overlapping_rows + gap_days > 0
"""


def _description_as_of_sql(as_of_date: str) -> str:
    return f"""first(coalesce(long_desc, '') ORDER BY start_date DESC, coalesce(long_desc, '') DESC)
        FILTER ({in_effect_on(as_of_date)})"""


CODE_SET_DIFF = f"""
SELECT diagnosis_code,
       CASE WHEN old_text IS NULL THEN 'added' WHEN new_text IS NULL THEN 'removed'
            ELSE 'reworded' END AS change_kind,
       old_text, new_text
FROM (SELECT diagnosis_code, {_description_as_of_sql("DATE '2021-04-01'")} AS old_text,
             {_description_as_of_sql("DATE '2022-04-01'")} AS new_text
      FROM diagnosis_codes GROUP BY diagnosis_code)
WHERE old_text IS DISTINCT FROM new_text
"""

PARSE_CODE_NOTICE = f"""
SELECT line_id, file_name, word AS diagnosis_code,
       ltrim(text[length(word) + 1:], {_WHITESPACE_CHARS}) AS description
FROM (SELECT *, trim(line_text, {_WHITESPACE_CHARS}) AS text,
             split_part(translate(text, {_WHITESPACE_CHARS}, '    '), ' ', 1) AS word
      FROM code_file_lines WHERE file_kind = 'notice')
WHERE regexp_full_match(word, '[A-Z][0-9]{{2}}([.][0-9A-Z]{{1,4}})?') AND text != word
"""

_ANNOUNCED_CODES = f"""
SELECT diagnosis_code, arg_max(description, line_id) AS description
FROM ({PARSE_CODE_NOTICE}) GROUP BY diagnosis_code
"""

NEW_CODES = f"""
SELECT * FROM ({_ANNOUNCED_CODES})
WHERE diagnosis_code NOT IN (SELECT diagnosis_code FROM diagnosis_codes)
"""

NOTICE_DATES = f"""
SELECT file_name, try_strptime(arg_min(written, line_id), '%B %d, %Y')::DATE AS effective_date
FROM (SELECT *, regexp_extract(line_text, '(January|February|March|April|May|June|July|August'
                || '|September|October|November|December) [0-9]{{1,2}}, [0-9]{{4}}') AS written
      FROM code_file_lines WHERE file_kind = 'notice')
WHERE written != '' AND line_id NOT IN (SELECT line_id FROM ({PARSE_CODE_NOTICE}))
GROUP BY file_name
"""

NOTICE_START_MISMATCH = f"""
WITH matched AS (
    SELECT file_name, diagnosis_code, effective_date,
           first(start_date ORDER BY abs(effective_date - start_date) NULLS LAST, start_date)
               FILTER (effective_date IS NOT NULL) AS start_date
    FROM ({PARSE_CODE_NOTICE}) LEFT JOIN ({NOTICE_DATES}) USING (file_name)
    LEFT JOIN diagnosis_codes USING (diagnosis_code) GROUP BY ALL
)
SELECT *, (effective_date - start_date)::INT AS days_early,
       CASE WHEN effective_date IS NULL THEN 'undated' WHEN start_date IS NULL THEN 'not_loaded'
            WHEN days_early > 0 THEN 'early' WHEN days_early < 0 THEN 'late'
            ELSE 'on_time' END AS finding
FROM matched
"""

_NEW_ROW = "diagnosis_code, description, description, 0, 0, DATE '2022-01-21', NULL, 0"

APPEND_CODE_ROWS = f"""
SELECT * FROM diagnosis_codes UNION ALL SELECT {_NEW_ROW} FROM ({PARSE_CODE_NOTICE})
"""

RELEASE_CODES = f"""
SELECT *, false AS added FROM diagnosis_codes UNION ALL SELECT {_NEW_ROW}, true FROM ({NEW_CODES})
"""

UPSERT_CODE_DESCRIPTIONS = f"""
SELECT c.* REPLACE (coalesce(description, c.short_desc) AS short_desc,
                    coalesce(description, c.long_desc) AS long_desc),
       if(description IS NULL OR (description = c.short_desc AND description = c.long_desc),
          'unchanged', 'updated') AS action
FROM diagnosis_codes c
LEFT JOIN ({_ANNOUNCED_CODES}) a ON a.diagnosis_code = c.diagnosis_code AND {IS_ACTIVE}
UNION ALL
SELECT {_NEW_ROW}, 'inserted' FROM ({_ANNOUNCED_CODES})
WHERE diagnosis_code NOT IN (SELECT diagnosis_code FROM ({ACTIVE_CODES}))
"""

REVISE_CODE_VERSIONS = f"""
WITH active AS ({ACTIVE_CODES}),
revised AS (
    SELECT * FROM ({_ANNOUNCED_CODES}) EXCEPT SELECT diagnosis_code, long_desc FROM active
), judged AS (
    SELECT *, if({IS_ACTIVE} AND diagnosis_code IN (SELECT diagnosis_code FROM revised),
                 'closed', 'unchanged') AS action
    FROM diagnosis_codes
)
SELECT * REPLACE (if(action = 'closed', DATE '2024-04-01', termination_date) AS termination_date)
FROM judged
UNION ALL
SELECT diagnosis_code, description, description, coalesce(max(poa_exempt), 0),
       coalesce(max(cc_type), 0), DATE '2024-04-01', NULL, 0, 'opened'
FROM revised LEFT JOIN active USING (diagnosis_code) GROUP BY diagnosis_code, description
"""

_CURRENT_DESCRIPTIONS = f"""
SELECT diagnosis_code, regexp_replace({_unicode_upper_sql(DESCRIPTION)}, '[\\r\\n]+', ' ', 'g') AS text
FROM ({ACTIVE_CODES})
QUALIFY row_number() OVER (
    PARTITION BY diagnosis_code ORDER BY start_date DESC NULLS LAST, {DESCRIPTION} DESC) = 1
"""

EXPORT_DESCRIPTIONS = (
    f"SELECT diagnosis_code || '|' || text AS line_text FROM ({_CURRENT_DESCRIPTIONS})"
)

_DESCRIPTION_FILES = (
    "SELECT DISTINCT file_name FROM code_file_lines WHERE file_kind = 'descriptions'"
)

_FILE_ENTRIES = f"""
SELECT file_name, trim(split_part(line_text, '|', 1), {_WHITESPACE_CHARS}) AS diagnosis_code,
       arg_max(trim(line_text[strpos(line_text, '|') + 1:], {_WHITESPACE_CHARS}), line_id) AS file_text
FROM code_file_lines
WHERE file_kind = 'descriptions' AND contains(line_text, '|') AND diagnosis_code != '' GROUP BY ALL
"""

MERGE_DESCRIPTIONS = f"""
WITH news AS (
    SELECT file_name, diagnosis_code, {_unicode_upper_sql("description")} AS text
    FROM ({_DESCRIPTION_FILES}), ({_ANNOUNCED_CODES})
)
SELECT file_name, diagnosis_code, diagnosis_code || '|' || coalesce(text, file_text) AS line_text,
       CASE WHEN file_text IS NULL THEN 'added' WHEN text != file_text THEN 'changed'
            ELSE 'kept' END AS action
FROM ({_FILE_ENTRIES}) FULL JOIN news USING (file_name, diagnosis_code)
"""

DESCRIPTION_DRIFT = f"""
WITH expected AS (
    SELECT file_name, diagnosis_code, trim(text, {_WHITESPACE_CHARS}) AS expected_text
    FROM ({_DESCRIPTION_FILES}), ({_CURRENT_DESCRIPTIONS})
)
SELECT file_name, diagnosis_code,
       CASE WHEN file_text IS NULL THEN 'missing' WHEN expected_text IS NULL THEN 'not_active'
            ELSE 'different' END AS finding,
       file_text, expected_text
FROM ({_FILE_ENTRIES}) FULL JOIN expected USING (file_name, diagnosis_code)
WHERE file_text IS DISTINCT FROM expected_text
"""

"""DuckDB reference queries that define the expected results, where SQL can express them."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
judged AS (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS first
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(first IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
       if(first IS DISTINCT FROM page_id, first, NULL) AS refers_to
FROM judged
"""

DUPLICATE_TEXTS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       rank() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, quality, toxic, list_filter([
        if(len(words) < 200, 'A', NULL),
        if(100 * list_unique(words) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
           step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5),
walked AS (
    SELECT *, filter_order[step] IN failed AS fails,
           coalesce(list_min([strpos(filter_order, each) FOR each IN failed]), 6) AS gone_at
    FROM judged, steps)
SELECT part, filter_order, step, count(*) FILTER (gone_at > step) AS kept,
       count(*) FILTER (gone_at = step) AS removed,
       count(*) FILTER (fails AND gone_at < step) AS redundant,
       count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
       count(*) FILTER (gone_at = step AND quality = 1) AS good_lost,
       count(*) FILTER (gone_at = step AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM walked GROUP BY part, filter_order, step
"""

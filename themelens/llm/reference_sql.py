"""DuckDB SQL of the corpus jobs whose result SQL can state, for comparison in tests."""

#: Documents with equal texts but for white space; the longest original stays, then the smallest id.
DOCUMENT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
), named AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY length(text) DESC, doc_id) AS keep_id
    FROM texts
)
SELECT doc_id, keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size, doc_id = keep_id AS kept,
       sha256(squeezed) AS text_sha256
FROM named
"""

#: The record that an archive holds of each page: of equal payloads the one with the largest id is stored.
#: (DuckDB has no base32, so digests are compared elsewhere.)
PAGE_ARCHIVES = """
WITH digests AS (
    SELECT page_id, coalesce(html, '') AS html, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_id
    FROM pages
)
SELECT page_id, strlen(html) AS payload_bytes,
       CASE WHEN page_id = stored_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> stored_id THEN stored_id END AS refers_to
FROM digests
"""

#: Every order of the five document filters, applied to every document.
FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part, coalesce(quality = 1, false)::INT AS good, coalesce(toxic = 1, false)::INT AS toxic,
           (CASE WHEN len(words) < 200 THEN 'A' ELSE '' END)
           || (CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END)
           || (CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END)
           || (CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END)
           || (CASE WHEN coalesce(min(doc_id) OVER (PARTITION BY text) < doc_id, false) THEN 'E' ELSE '' END) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), tried AS (
    SELECT part, filter_order, step, substr(filter_order, step, 1) AS letter, failed, good, toxic,
           contains(failed, substr(filter_order, step, 1)) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM failures, steps
), counted AS (
    SELECT part, filter_order, step, letter, count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good = 1) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM tried GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""

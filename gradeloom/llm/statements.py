"""Reference DuckDB SQL over ``documents`` and ``pages`` that defines expected query results."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS normalised
    FROM documents
)
WINDOW same AS (PARTITION BY normalised)
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS run
    FROM places
), judged AS (
    SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
), judged AS (
    SELECT *, payload_bytes >= 100 AND page_id != first_id AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM judged
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM places
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM runs WHERE place = 0 OR place + 5 <= n_words
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n >= 75 * (one.n_shingles + other.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size,
       doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

REPEATED_BYTES = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS raw, octet_length(raw) AS n_bytes FROM documents
), places AS (
    SELECT doc_id, place, raw[place:place] AS byte, raw[place:place + 199] AS run
    FROM (SELECT doc_id, raw, unnest(range(1, n_bytes + 1)) AS place FROM texts)
), repeats AS (
    SELECT run, true AS repeated FROM places WHERE octet_length(run) = 200
    GROUP BY run HAVING count(*) > 1
), covered AS (
    SELECT doc_id, place, byte, count(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 199 PRECEDING AND CURRENT ROW
    ) > 0 AS removed
    FROM places LEFT JOIN repeats USING (run)
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (
        PARTITION BY doc_id ORDER BY place
    ) AS opens
    FROM covered
)
SELECT doc_id, n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN spans USING (doc_id)
GROUP BY doc_id, n_bytes
"""

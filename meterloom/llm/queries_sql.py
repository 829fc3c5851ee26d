"""Brute-force DuckDB SQL reference implementations of the queries that have exactly one correct result."""

_WORD = r"[^\x20\x09-\x0D]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD}') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1, 1)), '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD}') AS w FROM documents
), passages AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS first_word,
        unnest(list_transform(range(1, len(w) - 48), lambda i: md5_number(array_to_string(w[i:i + 49], ' ')))) AS p
    FROM words
), repeated AS (
    SELECT doc_id, first_word FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY p)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_word, first_word + 50)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM words)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

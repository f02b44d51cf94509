"""Reference DuckDB SQL for two of the queries, not optimized for scale."""

EXACT_DUPLICATES = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept,
    sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE
words AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(
            [
                concat_ws(' ', words[i], words[i + 1], words[i + 2])
                FOR i IN range(1, greatest(len(words) - 1, 2))
            ]
        ) AS shingle
    FROM words
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS overlap
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared
    JOIN sizes one ON one.doc_id = shared.doc_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * overlap >= 90 * (one.n_shingles + other.n_shingles - overlap)
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

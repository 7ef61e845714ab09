WITH RECURSIVE texts AS {{ llm.document_words }},
places AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(length - 3, 1)
), sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT ours.doc_id AS one, theirs.doc_id AS other
    FROM sized AS ours JOIN sized AS theirs USING (shingle)
    GROUP BY one, other, ours.size, theirs.size
    HAVING 100 * count(*) >= 80 * (ours.size + theirs.size - count(*))
), reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept,
       sha256(content) AS text_sha256
FROM texts
JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
LEFT JOIN sizes USING (doc_id)

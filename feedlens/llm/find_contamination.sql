WITH
texts AS (
    SELECT 'doc' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
shingles AS (
    SELECT DISTINCT kind, id,
        unnest(list_transform(range(1, len(words) - 3), lambda n: words[n:n + 4])) AS shingle
    FROM (SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM texts)
),
items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE kind = 'item'
),
matches AS (
    SELECT docs.id AS doc_id, items.id AS item_id, count(*) / any_value(size) AS share
    FROM shingles AS docs JOIN items USING (shingle)
    WHERE kind = 'doc'
    GROUP BY ALL HAVING share >= 0.8
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items, item_id,
    containment
FROM documents LEFT JOIN (
    SELECT doc_id, count(*) AS n_items, first(item_id ORDER BY share DESC, item_id) AS item_id,
        max(share) AS containment
    FROM matches GROUP BY doc_id
) USING (doc_id)

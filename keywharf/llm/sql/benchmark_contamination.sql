WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, list(word) OVER onwards AS ten
    FROM placed WINDOW onwards AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), sought AS (
    SELECT item_id, ten AS passage FROM windows WHERE item_id IS NOT NULL AND place <= greatest(n_words - 9, 1)
), offered AS (
    SELECT doc_id, place, ten[1:size] AS passage
    FROM windows, (SELECT DISTINCT len(passage) AS size FROM sought) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit FROM offered JOIN sought USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL

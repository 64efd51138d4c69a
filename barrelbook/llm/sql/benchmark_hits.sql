-- uses: folded_documents
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM folded_documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
),
items AS (
    SELECT item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM benchmark
),
windows AS (
    SELECT item_id, unnest([words[first:first + 9] FOR first IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items
    WHERE len(words) > 0
),
phrases AS (SELECT doc_id, place, words[1:size] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS size FROM windows)),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit FROM phrases JOIN windows USING (phrase))
SELECT doc_id,
       len(words) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

-- uses: folded_documents
WITH split AS (
    -- The CRC-32 of the id's digits, one bit at a time.
    SELECT doc_id,
           xor(4294967295, list_reduce(
               flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384),
               4294967295
           )) % 10 = 0 AS held_out,
           list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '') AS words
    FROM folded_documents
),
tokens AS (SELECT doc_id, held_out, unnest(words) AS word FROM split),
counts AS (SELECT word, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT coalesce(sum(times), 0)::BIGINT AS train_tokens, count(*) AS known FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
       sum(log10((coalesce(times, 0) + 0.1e0) / (train_tokens + 0.1e0 * (known + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY doc_id, held_out, train_tokens

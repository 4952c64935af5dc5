-- A space, which no word holds, stands for the end token.
WITH tokens AS (
    SELECT doc_id, crc32(CAST(doc_id AS VARCHAR)) % 7 = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(times), 0) AS BIGINT) AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
    fsum(log10((coalesce(times, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens

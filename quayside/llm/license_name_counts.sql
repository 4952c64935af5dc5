WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)), lambda at_word:
        words[at_word + 1] = phrase[1] AND words[at_word + 1 : at_word + len(phrase)] = phrase)) AS place
    FROM texts, (VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')) AS names(phrase, label)
    WHERE list_has_all(words, phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id

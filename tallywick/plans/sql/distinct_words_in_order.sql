WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\t-\r\x85\pZ]+') AS words FROM documents
),
firsts AS (
    SELECT doc_id, word, min(position) AS position
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split)
    GROUP BY doc_id, word
),
lists AS (
    SELECT doc_id, list(word ORDER BY position) AS distinct_words FROM firsts GROUP BY doc_id
)
SELECT doc_id, CAST(len(words) AS INTEGER) AS word_count, coalesce(distinct_words, []) AS distinct_words
FROM split LEFT JOIN lists USING (doc_id)

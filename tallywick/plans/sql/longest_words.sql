WITH vocabulary AS (
    SELECT DISTINCT doc_id, unnest(regexp_extract_all(text, '[^\t-\r\x85\pZ]+')) AS word FROM documents
)
SELECT doc_id, CAST(count(*) FILTER (length(word) > 10) AS INTEGER) AS long_words,
       coalesce(list(word ORDER BY length(word) DESC, word) FILTER (word IS NOT NULL), [])[1:3] AS longest
FROM documents LEFT JOIN vocabulary USING (doc_id)
GROUP BY doc_id

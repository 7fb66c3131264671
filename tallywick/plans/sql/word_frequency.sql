SELECT word, count(*) AS frequency, CAST(length(word) AS INTEGER) AS length
FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r\x85\pZ]+')) AS word FROM documents)
GROUP BY word

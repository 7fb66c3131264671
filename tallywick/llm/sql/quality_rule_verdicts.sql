WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs
), windows AS (
    SELECT doc_id, position, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
), repeats AS (
    SELECT doc_id, count(DISTINCT position + step) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, lower(regexp_replace(trim(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), ' '), '[0-9]+', '0', 'g')) AS key
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM docs)
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, key) > 5 AS dropped
    FROM lines
    WHERE key <> ''
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (dropped) AS n_dropped,
        sum(length(line) + 1) FILTER (dropped) AS chars
    FROM judged
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, length(text) AS size, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_dropped, 0) AS n_dropped, least(coalesce(chars, 0), length(text))::BIGINT AS dropped_chars
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * dropped_chars <= size AND size - dropped_chars >= 50 AS kept,
    n_dropped, dropped_chars
FROM measured

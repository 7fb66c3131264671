WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS filter, filter_order[:step - 1] AS earlier
    FROM orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
), docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM docs
), applied AS (
    SELECT *, contains(failed, filter) AS fails, translate(failed, earlier, '') <> failed AS gone FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, filter,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = filter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM applied
    GROUP BY ALL
)
SELECT * EXCLUDE (filter), (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley, filter FROM counted

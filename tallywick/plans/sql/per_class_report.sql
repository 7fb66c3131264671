WITH scores AS (
    SELECT stage, y_true, y_score
    FROM feature_log
    WHERE y_true IN (0, 1) AND isfinite(y_score) AND y_score BETWEEN 0 AND 1
),
classes AS (
    SELECT class, count(*) FILTER (y_true = class) AS support,
           count(*) FILTER (y_true = class AND called = class) AS correct,
           coalesce(correct / nullif(count(*) FILTER (called = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT y_true, CAST(y_score >= 0.5 AS INTEGER) AS called, unnest([0, 1]) AS class FROM scores)
    GROUP BY class
),
lines AS (
    SELECT CAST(class AS VARCHAR) AS item, p, r, f, support FROM classes
    UNION ALL
    SELECT 'macro', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL
    SELECT 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support), sum(support)
    FROM classes
)
SELECT item, p AS "precision", r AS recall, f AS f1, CAST(support AS BIGINT) AS support,
       (SELECT sum(correct) / sum(support) FROM classes) AS accuracy
FROM lines

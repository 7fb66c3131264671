WITH scores AS (
    SELECT stage, y_true, y_score
    FROM feature_log
    WHERE y_true IN (0, 1) AND isfinite(y_score) AND y_score BETWEEN 0 AND 1
),
steps AS (
    SELECT y_score AS threshold, sum(y_true) AS pos, sum(1 - y_true) AS neg FROM scores GROUP BY y_score
    UNION ALL
    SELECT CAST('-Infinity' AS DOUBLE), 0, 0
)
SELECT row_number() OVER descending - 1 AS point, threshold,
       CAST(sum(pos) OVER descending - pos AS BIGINT) AS tp, CAST(sum(neg) OVER descending - neg AS BIGINT) AS fp,
       coalesce(tp / nullif(sum(pos) OVER (), 0), 0) AS tpr, coalesce(fp / nullif(sum(neg) OVER (), 0), 0) AS fpr
FROM steps
WINDOW descending AS (ORDER BY threshold DESC)

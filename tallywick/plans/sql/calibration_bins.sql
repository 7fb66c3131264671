WITH scores AS (
    SELECT y_true, least(greatest(y_score, 1e-12), 1 - 1e-12) AS score, unnest(range(10)) AS bin
    FROM feature_log
    WHERE y_true IN (0, 1) AND isfinite(y_score) AND y_score BETWEEN 0 AND 1
)
SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score, avg(y_true) AS positive_rate
FROM scores
WHERE score >= bin / 10 AND score < (bin + 1) / 10
GROUP BY bin

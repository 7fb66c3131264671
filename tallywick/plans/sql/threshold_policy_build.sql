WITH scores AS (
    SELECT y_true,
           -0.4 + 0.8 * ((features[1] - 10) / 2) - 1.2 * (features[2] - 5)
               + 0.3 * features[3] + 0.1 * ((features[4] - 100) / 25) AS z,
           1 / (1 + exp(-least(greatest(z, -50), 50))) AS y_score
    FROM feature_log
    WHERE y_true IN (0, 1) AND len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
ranked AS (
    SELECT y_true, rank() OVER (ORDER BY y_score) + (count(*) OVER (PARTITION BY y_score) - 1) / 2 AS midrank
    FROM scores
),
outcomes AS (
    SELECT CAST(step AS INTEGER) AS step, step / 20 AS threshold,
           count(*) FILTER (y_true = 0 AND y_score < step / 20) AS tn,
           count(*) FILTER (y_true = 0 AND y_score >= step / 20) AS fp,
           count(*) FILTER (y_true = 1 AND y_score < step / 20) AS fn,
           count(*) FILTER (y_true = 1 AND y_score >= step / 20) AS tp
    FROM (SELECT *, unnest(range(1, 20)) AS step FROM scores)
    GROUP BY step
)
SELECT step, threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       row_number() OVER (ORDER BY f1 DESC, step) = 1 AS chosen,
       (SELECT (sum(y_true * midrank) - sum(y_true) * (sum(y_true) + 1) / 2) / nullif(sum(y_true) * sum(1 - y_true), 0)
        FROM ranked) AS validation_auc
FROM outcomes

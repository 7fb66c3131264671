WITH scores AS (
    SELECT stage, y_true, y_score
    FROM feature_log
    WHERE y_true IN (0, 1) AND isfinite(y_score) AND y_score BETWEEN 0 AND 1
),
outcomes AS (
    SELECT stage, CAST(step AS INTEGER) AS step, step / 500 AS threshold,
           count(*) FILTER (y_true = 0 AND y_score < step / 500) AS tn,
           count(*) FILTER (y_true = 0 AND y_score >= step / 500) AS fp,
           count(*) FILTER (y_true = 1 AND y_score < step / 500) AS fn,
           count(*) FILTER (y_true = 1 AND y_score >= step / 500) AS tp
    FROM (SELECT *, unnest(range(0, 501)) AS step FROM scores)
    GROUP BY stage, step
),
rates AS (
    SELECT stage, fp / nullif(fp + tn, 0) AS fpr, tp / nullif(tp + fn, 0) AS tpr FROM outcomes
),
strips AS (
    SELECT stage, (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS strip
    FROM rates
    WINDOW along AS (PARTITION BY stage ORDER BY fpr, tpr)
),
ranked AS (
    SELECT *, least(greatest(y_score, 1e-15), 1 - 1e-15) AS limited,
           rank() OVER (PARTITION BY stage ORDER BY y_score)
               + (count(*) OVER (PARTITION BY stage, y_score) - 1) / 2 AS midrank
    FROM scores
),
exact AS (
    SELECT stage, avg(-ln(CASE y_true WHEN 1 THEN limited ELSE 1 - limited END)) AS log_loss,
           avg((y_score - y_true) ** 2) AS brier,
           (sum(y_true * midrank) - sum(y_true) * (sum(y_true) + 1) / 2) / nullif(sum(y_true) * sum(1 - y_true), 0)
               AS roc_auc
    FROM ranked
    GROUP BY stage
)
SELECT stage, tn, fp, fn, tp, roc_auc, grid_auc, log_loss, brier
FROM outcomes
JOIN exact USING (stage)
JOIN (SELECT stage, sum(strip) AS grid_auc FROM strips GROUP BY stage) USING (stage)
WHERE step = 250

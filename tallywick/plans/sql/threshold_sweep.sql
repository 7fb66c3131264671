WITH scores AS (
    SELECT stage, y_true, y_score
    FROM feature_log
    WHERE y_true IN (0, 1) AND isfinite(y_score) AND y_score BETWEEN 0 AND 1
),
outcomes AS (
    SELECT CAST(step AS INTEGER) AS step, step / 500 AS threshold,
           count(*) FILTER (y_true = 0 AND y_score < step / 500) AS tn,
           count(*) FILTER (y_true = 0 AND y_score >= step / 500) AS fp,
           count(*) FILTER (y_true = 1 AND y_score < step / 500) AS fn,
           count(*) FILTER (y_true = 1 AND y_score >= step / 500) AS tp
    FROM (SELECT *, unnest(range(0, 501)) AS step FROM scores)
    GROUP BY step
),
rated AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(fp / nullif(fp + tn, 0), 0) AS fpr, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           fp + 10 * fn AS cost
    FROM outcomes
)
SELECT *,
       recall >= 0.95 AND row_number() OVER (ORDER BY recall < 0.95, "precision" DESC, step) = 1 AS best_for_recall,
       row_number() OVER (ORDER BY cost, step) = 1 AS best_for_cost,
       row_number() OVER (ORDER BY f1 DESC, step) = 1 AS best_for_f1
FROM rated

WITH cells AS (
    SELECT row_id, observed_at, stage, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature,
           unnest(features) AS x
    FROM feature_log
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
usual AS (
    SELECT feature, quantile_cont(x, 0.01) AS low, quantile_cont(x, 0.99) AS high
    FROM cells
    WHERE stage = 'train'
    GROUP BY feature
),
extremes AS (
    SELECT row_id, bool_or(x NOT BETWEEN low AND high) AS extreme FROM cells JOIN usual USING (feature) GROUP BY row_id
),
judged AS (
    SELECT y_true, y_score, extreme, (y_score >= 0.5) <> (y_true = 1) AS wrong
    FROM feature_log JOIN extremes USING (row_id)
    WHERE stage = 'prod' AND y_true IN (0, 1) AND isfinite(y_score) AND y_score BETWEEN 0 AND 1
)
SELECT count(*) AS n, count(*) FILTER (wrong AND y_true = 0) AS false_pos,
       count(*) FILTER (wrong AND y_true = 1) AS false_neg, count(*) FILTER (wrong AND extreme) AS extreme_errors,
       extreme_errors / greatest(false_pos + false_neg, 1) AS extreme_error_rate,
       avg(y_score) FILTER (y_true = 1) AS mean_pos_score, avg(y_score) FILTER (y_true = 0) AS mean_neg_score
FROM judged

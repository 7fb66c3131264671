WITH judged AS (
    SELECT row_id, CAST(len(features) AS INTEGER) AS width,
           list_position(list_transform(features, lambda x: coalesce(isfinite(x), false)), false) - 1 AS first_bad,
           CASE
               WHEN features IS NULL THEN 'no_features'
               WHEN width <> 8 THEN 'wrong_width'
               WHEN first_bad >= 0 THEN 'not_finite'
               WHEN y_true IS NULL OR y_true NOT IN (0, 1) THEN 'bad_label'
           END AS problem
    FROM feature_log
)
SELECT row_id, problem, width, CAST(CASE WHEN problem = 'not_finite' THEN first_bad END AS INTEGER) AS first_bad_feature
FROM judged
WHERE problem IS NOT NULL

WITH cells AS (
    SELECT row_id, observed_at, stage, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature,
           unnest(features) AS x
    FROM feature_log
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
)
SELECT stage, feature, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std_dev, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM cells
GROUP BY stage, feature

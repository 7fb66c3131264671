WITH cells AS (
    SELECT row_id, observed_at, stage, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature,
           unnest(features) AS x
    FROM feature_log
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
baseline AS (
    SELECT feature, avg(x) AS mu, CASE WHEN stddev_pop(x) < 1e-12 THEN 1 ELSE stddev_pop(x) END AS sigma
    FROM cells
    WHERE stage = 'train'
    GROUP BY feature
)
SELECT CAST(observed_at AS DATE) AS day, feature, count(*) AS n, (avg(x) - mu) / sigma AS mean_z,
       stddev_pop(x) / sigma AS std_ratio, abs(mean_z) >= 3 AS shifted
FROM cells JOIN baseline USING (feature)
WHERE stage = 'prod'
GROUP BY day, feature, mu, sigma

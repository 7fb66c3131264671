WITH cells AS (
    SELECT row_id, observed_at, stage, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature,
           unnest(features) AS x
    FROM feature_log
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
logged AS (
    SELECT row_id, stage, feature, CASE WHEN feature = 0 THEN ln(1 + x) ELSE x END AS x
    FROM cells
    WHERE row_id NOT IN (SELECT row_id FROM cells WHERE feature = 0 AND x < 0)
),
fitted AS (
    SELECT feature, avg(x) AS mu, stddev_pop(x) AS sigma FROM logged WHERE stage = 'train' GROUP BY feature
),
scaled AS (
    SELECT *, (x - mu) / CASE WHEN sigma < 1e-12 THEN 1 ELSE sigma END AS z FROM logged JOIN fitted USING (feature)
)
SELECT row_id, stage,
       max(z) FILTER (feature = 0) AS z0, max(z) FILTER (feature = 1) AS z1,
       max(z) FILTER (feature = 2) AS z2, max(z) FILTER (feature = 3) AS z3,
       max(z) FILTER (feature = 4) AS z4, max(z) FILTER (feature = 5) AS z5,
       max(z) FILTER (feature = 6) AS z6, max(z) FILTER (feature = 7) AS z7
FROM scaled
GROUP BY row_id, stage

WITH cells AS (
    SELECT row_id, observed_at, stage, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature,
           unnest(features) AS x
    FROM feature_log
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
ranges AS (
    SELECT feature, min(x) AS low, max(x) AS high FROM cells WHERE stage = 'train' GROUP BY feature
)
SELECT feature, count(*) FILTER (stage = 'prod') AS seen, count(*) FILTER (stage = 'prod' AND x < low) AS below,
       count(*) FILTER (stage = 'prod' AND x > high) AS above
FROM cells JOIN ranges USING (feature)
GROUP BY feature

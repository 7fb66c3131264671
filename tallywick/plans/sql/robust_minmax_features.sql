WITH cells AS (
    SELECT row_id, observed_at, stage, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature,
           unnest(features) AS x
    FROM feature_log
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
quartiles AS (
    SELECT feature, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM cells
    WHERE stage = 'train'
    GROUP BY feature
),
robust AS (
    SELECT row_id, stage, feature, (x - median) / CASE WHEN iqr < 1e-12 THEN 1 ELSE iqr END AS r
    FROM cells JOIN quartiles USING (feature)
),
ranges AS (
    SELECT feature, min(r) AS low, max(r) - min(r) AS span FROM robust WHERE stage = 'train' GROUP BY feature
),
scaled AS (
    SELECT row_id, stage, feature, r, (r - low) / CASE WHEN span < 1e-12 THEN 1 ELSE span END AS unlimited,
           least(greatest(unlimited, 0), 1) AS m
    FROM robust JOIN ranges USING (feature)
)
SELECT row_id, stage,
       max(r) FILTER (feature = 0) AS r0, max(r) FILTER (feature = 1) AS r1,
       max(r) FILTER (feature = 2) AS r2, max(r) FILTER (feature = 3) AS r3,
       max(r) FILTER (feature = 4) AS r4, max(r) FILTER (feature = 5) AS r5,
       max(r) FILTER (feature = 6) AS r6, max(r) FILTER (feature = 7) AS r7,
       max(m) FILTER (feature = 0) AS m0, max(m) FILTER (feature = 1) AS m1,
       max(m) FILTER (feature = 2) AS m2, max(m) FILTER (feature = 3) AS m3,
       max(m) FILTER (feature = 4) AS m4, max(m) FILTER (feature = 5) AS m5,
       max(m) FILTER (feature = 6) AS m6, max(m) FILTER (feature = 7) AS m7,
       CAST(count(*) FILTER (m <> unlimited) AS INTEGER) AS clipped_cells
FROM scaled
GROUP BY row_id, stage

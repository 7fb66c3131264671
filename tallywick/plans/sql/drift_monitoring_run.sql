WITH RECURSIVE cells AS (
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
),
sorted AS (
    SELECT feature, list(m ORDER BY m) AS sorted FROM scaled WHERE stage = 'train' GROUP BY feature
),
deciles AS (
    SELECT feature, tenth, tenth * (len(sorted) - 1) AS tenfold, sorted[1 + tenfold // 10] AS below,
           below + (sorted[1 + (tenfold + 9) // 10] - below) * (tenfold % 10 / 10) AS decile
    FROM (SELECT *, unnest(range(11)) AS tenth FROM sorted)
),
edges AS (
    SELECT feature, tenth, decile AS edge FROM deciles WHERE tenth = 0
    UNION ALL
    SELECT edges.feature, deciles.tenth, CASE WHEN decile > edge THEN decile ELSE edge + 1e-12 END
    FROM edges JOIN deciles ON deciles.feature = edges.feature AND deciles.tenth = edges.tenth + 1
),
bins AS (
    SELECT feature, tenth, edge AS low, lead(edge) OVER (PARTITION BY feature ORDER BY tenth) AS high
    FROM edges
    QUALIFY high IS NOT NULL
),
counts AS (
    SELECT bins.feature, count(*) FILTER (stage = 'prod') AS later, count(*) FILTER (stage = 'train') AS earlier
    FROM bins
    LEFT JOIN scaled ON scaled.feature = bins.feature AND m >= low AND (m < high OR tenth = 9 AND m = high)
    GROUP BY bins.feature, tenth
),
shares AS (
    SELECT feature, later,
           greatest(later / greatest(sum(later) OVER (PARTITION BY feature), 1), 1e-6) AS p,
           greatest(earlier / sum(earlier) OVER (PARTITION BY feature), 1e-6) AS q
    FROM counts
),
stability AS (
    SELECT feature, sum((p - q) * ln(p / q)) AS psi, sum(later) AS binned FROM shares GROUP BY feature
),
stages AS (
    SELECT stage, feature, count(*) AS n, count(*) FILTER (m <> unlimited) AS clipped, avg(m) AS mean,
           stddev_pop(m) AS deviation, CASE WHEN deviation < 1e-12 THEN 1 ELSE deviation END AS divisor
    FROM scaled
    GROUP BY stage, feature
)
SELECT feature, prod.clipped, (prod.mean - train.mean) / train.divisor AS mean_z,
       prod.deviation / train.divisor AS std_ratio, abs(mean_z) >= 3 AS shifted, psi,
       CAST(prod.n - binned AS BIGINT) AS unbinned
FROM stages AS prod JOIN stages AS train USING (feature) JOIN stability USING (feature)
WHERE prod.stage = 'prod' AND train.stage = 'train'

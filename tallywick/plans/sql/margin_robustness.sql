WITH margins AS (
    SELECT y_true, unnest([5, 8]) AS eps_tenths,
           -0.4 + 0.8 * ((features[1] - 10) / 2) - 1.2 * (features[2] - 5)
               + 0.3 * features[3] + 0.1 * ((features[4] - 100) / 25) AS z
    FROM feature_log
    WHERE stage = 'prod' AND y_true IN (0, 1)
      AND len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
moved AS (
    SELECT *, z >= 0 AS earlier,
           z + (1 - 2 * y_true) * eps_tenths / 10 * sqrt(0.4 ** 2 + 1.2 ** 2 + 0.3 ** 2 + 0.004 ** 2) >= 0 AS later
    FROM margins
)
SELECT eps_tenths, count(*) AS n, count(*) FILTER (earlier = (y_true = 1)) / n AS accuracy_before,
       count(*) FILTER (later = (y_true = 1)) / n AS accuracy_after, count(*) FILTER (earlier <> later) AS flipped
FROM moved
GROUP BY eps_tenths

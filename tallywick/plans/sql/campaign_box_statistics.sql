WITH quartiles AS (
    SELECT campaign, count(cost) AS n, quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.5) AS median,
           quantile_cont(cost, 0.75) AS q3
    FROM ads
    GROUP BY campaign
),
judged AS (
    SELECT *, cost BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ads JOIN quartiles USING (campaign)
    WHERE cost IS NOT NULL
)
SELECT campaign, n, q1, median, q3,
       least(min(cost) FILTER (inside), q1) AS lower_whisker,
       greatest(max(cost) FILTER (inside), q3) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM judged
GROUP BY campaign, n, q1, median, q3

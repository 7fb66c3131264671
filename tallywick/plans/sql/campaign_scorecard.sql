WITH totals AS (
    SELECT campaign,
           CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
           CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
           CAST(coalesce(sum(cost), 0) AS BIGINT) AS cost
    FROM ads
    WHERE campaign IS NOT NULL
    GROUP BY campaign
),
rated AS (
    SELECT *, clicks / nullif(impressions, 0) AS ctr, cost / nullif(clicks, 0) AS cpc,
           ctr / nullif(cpc, 0) AS efficiency_score, 100 * cost / nullif(sum(cost) OVER (), 0) AS spend_share
    FROM totals
)
SELECT *,
       efficiency_score IS NOT NULL
           AND row_number() OVER (ORDER BY efficiency_score DESC NULLS LAST, cost DESC, campaign) = 1 AS to_scale,
       efficiency_score IS NOT NULL
           AND row_number() OVER (ORDER BY efficiency_score NULLS LAST, cost DESC, campaign) = 1 AS to_pause,
       CASE WHEN ctr < 0.01 THEN 'pause' WHEN ctr <= 0.05 THEN 'review' WHEN ctr > 0.05 THEN 'scale' END AS ctr_action
FROM rated

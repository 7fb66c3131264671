WITH campaigns AS (
    SELECT campaign,
           sum(clicks) / nullif(sum(impressions), 0) AS ctr,
           sum(cost) / nullif(sum(clicks), 0) AS cpc,
           ctr / nullif(cpc, 0) AS efficiency,
           (SELECT sum(clicks) / nullif(sum(impressions), 0) FROM ads) AS pooled_ctr,
           (SELECT sum(cost) / nullif(sum(clicks), 0) FROM ads) AS pooled_cpc
    FROM ads
    GROUP BY campaign
)
SELECT campaign, ctr, cpc,
       coalesce(ctr > pooled_ctr, false) AS above_pooled_ctr,
       coalesce(ctr > avg(ctr) OVER (), false) AS above_mean_ctr,
       coalesce(cpc > pooled_cpc, false) AS costlier,
       coalesce(cpc > pooled_cpc AND ctr < pooled_ctr, false) AS wasting,
       CASE WHEN efficiency IS NOT NULL THEN rank() OVER (ORDER BY efficiency DESC NULLS LAST) END AS efficiency_rank,
       CASE WHEN ctr + cpc IS NOT NULL THEN rank() OVER (ORDER BY ctr + cpc IS NULL, ctr DESC, cpc) END AS budget_rank
FROM campaigns

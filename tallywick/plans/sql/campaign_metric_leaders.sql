WITH scaled AS (
    SELECT *,
           CASE WHEN impressions = 0 THEN 0 ELSE clicks / impressions END * 10000 AS ctr_units,
           CASE WHEN clicks = 0 THEN 0 ELSE cost / clicks END * 100 AS cpc_units,
           CASE WHEN impressions = 0 THEN 0 ELSE cost / impressions * 1000 END * 100 AS cpm_units
    FROM ads
),
rounded AS (
    SELECT ad_id, campaign, clicks, impressions, cost, round_even(ctr_units, 0) AS ctr_units,
           round_even(cpc_units, 0) AS cpc_units, round_even(cpm_units, 0) AS cpm_units
    FROM scaled
),
means AS (
    SELECT campaign, avg(clicks) AS clicks, avg(impressions) AS impressions, avg(cost) AS cost,
           avg(ctr_units) / 10000 AS ctr, avg(cpc_units) / 100 AS cpc, avg(cpm_units) / 100 AS cpm
    FROM rounded
    WHERE campaign IS NOT NULL
    GROUP BY campaign
)
SELECT metric,
       first(campaign ORDER BY mean DESC, campaign) AS top_campaign, max(mean) AS top_mean,
       first(campaign ORDER BY mean, campaign) AS bottom_campaign, min(mean) AS bottom_mean
FROM means UNPIVOT (mean FOR metric IN (clicks, impressions, cost, ctr, cpc, cpm))
GROUP BY metric

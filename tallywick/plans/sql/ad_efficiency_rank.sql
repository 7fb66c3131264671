WITH rated AS (
    SELECT ad_id, campaign, cost,
           CASE WHEN impressions = 0 THEN 0 ELSE clicks / impressions END AS ctr,
           CASE WHEN clicks = 0 THEN 0 ELSE cost / clicks END AS cpc
    FROM ads
    WHERE clicks IS NOT NULL AND impressions IS NOT NULL AND cost IS NOT NULL
)
SELECT *, rank() OVER (ORDER BY ctr DESC, cpc) AS efficiency_rank, ctr > avg(ctr) OVER () AS above_mean_ctr,
       ctr < 0.01 OR cpc > 10 AS wasting
FROM rated

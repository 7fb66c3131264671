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
)
SELECT ad_id, campaign, clicks, impressions, cost,
       ctr_units / 10000 AS ctr, cpc_units / 100 AS cpc, cpm_units / 100 AS cpm
FROM rounded

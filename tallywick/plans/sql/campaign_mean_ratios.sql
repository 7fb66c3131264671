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
    SELECT campaign, count(*) AS ads, avg(ctr_units) / 10000 AS avg_ctr, avg(cpc_units) / 100 AS avg_cpc,
           avg_ctr IS NOT NULL AND avg_cpc IS NOT NULL AS competes
    FROM rounded
    WHERE campaign IS NOT NULL
    GROUP BY campaign
),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY competes ORDER BY avg_ctr DESC, avg_cpc, campaign) AS best,
           row_number() OVER (PARTITION BY competes ORDER BY avg_cpc DESC, avg_ctr, campaign) AS worst
    FROM means
)
SELECT campaign, ads, avg_ctr, avg_cpc,
       CAST(CASE WHEN competes AND best <= 2 THEN best END AS INTEGER) AS best_place,
       competes AND worst = 1 AS wasteful
FROM placed

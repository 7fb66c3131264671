-- Load the ads into a table of their own; then ask how the campaigns perform.
CREATE TABLE ad_totals (ad_id BIGINT, campaign STRING, clicks BIGINT, impressions BIGINT, cost BIGINT) USING parquet;

SELECT 'rows_before' AS question, string(NULL) AS campaign, double(count(*)) AS value FROM ad_totals;

INSERT INTO ad_totals SELECT ad_id, campaign, clicks, impressions, cost FROM ads;

CREATE TEMPORARY VIEW campaign_sums AS
SELECT *, try_divide(clicks, impressions) AS ctr
FROM (
    SELECT campaign, double(sum(clicks)) AS clicks, double(sum(impressions)) AS impressions, double(sum(cost)) AS cost
    FROM ad_totals
    GROUP BY campaign
);

SELECT 'rows_after' AS question, string(NULL) AS campaign, double(count(*)) AS value FROM ad_totals;

SELECT 'clicks' AS question, campaign, clicks AS value FROM campaign_sums;

SELECT 'ctr_percent' AS question, campaign, try_divide(100 * clicks, impressions) AS value FROM campaign_sums;

SELECT 'cpc' AS question, campaign, try_divide(cost, clicks) AS value FROM campaign_sums;

SELECT 'cost_share' AS question, campaign, try_divide(100 * cost, (SELECT sum(cost) FROM ad_totals)) AS value
FROM campaign_sums;

SELECT 'top_ctr' AS question, campaign, ctr AS value
FROM campaign_sums
WHERE ctr IS NOT NULL
ORDER BY ctr DESC, campaign NULLS LAST
LIMIT 1;

/* Rounding can put the mean of equal rates just below them; greatest() prevents that. */
SELECT 'above_mean_ctr' AS question, campaign, ctr AS value
FROM campaign_sums
WHERE ctr > (SELECT greatest(avg(ctr), min(ctr)) FROM campaign_sums);

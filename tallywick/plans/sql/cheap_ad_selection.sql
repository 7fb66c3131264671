SELECT ad_id AS id, campaign, cost,
       CASE WHEN impressions = 0 THEN 0 ELSE clicks / impressions END AS ctr,
       coalesce(ctr > 0.02, false) AS engaging,
       coalesce(campaign IN ('Tavzelbri_Retarget', 'Osgritho_Reach'), false) AS watched
FROM ads
WHERE cost < 250 AND (engaging OR watched)

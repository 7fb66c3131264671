SELECT row_no,
       CASE WHEN NOT isnan(daily_time_on_site) THEN daily_time_on_site END AS daily_time_on_site,
       age,
       CASE WHEN NOT isnan(area_income) THEN area_income END AS area_income,
       CASE WHEN NOT isnan(daily_internet_usage) THEN daily_internet_usage END AS daily_internet_usage,
       nullif(ad_topic_line, '') AS ad_topic_line,
       nullif(city, '') AS city,
       male,
       nullif(country, '') AS country,
       nullif(visit_time, '') AS visit_time,
       clicked_on_ad
FROM ad_visits

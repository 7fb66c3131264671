SELECT feature, count(*) AS n, regr_slope(price, x) AS slope, regr_intercept(price, x) AS intercept,
       regr_r2(price, x) AS r2
FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM homes)
UNPIVOT (x FOR feature IN (living_area, bathrooms, bedrooms, lot_size, age, fireplace))
WHERE isfinite(x) AND isfinite(price)
GROUP BY feature

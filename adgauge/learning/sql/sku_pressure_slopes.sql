SELECT customer_key, sku, day_count,
       CASE WHEN fittable THEN slope END AS slope,
       CASE WHEN fittable THEN intercept END AS intercept,
       CASE WHEN fittable AND moves THEN r_squared END AS r_squared
FROM (
    SELECT customer_key, sku, count(*) AS day_count,
           count(*) >= 5 AND count(DISTINCT pressure) > 1 AS fittable,
           count(DISTINCT position_category) > 1 AS moves,
           regr_slope(position_category, pressure) AS slope,
           regr_intercept(position_category, pressure) AS intercept,
           regr_r2(position_category, pressure) AS r_squared
    FROM selling_days_with_pressure
    GROUP BY ALL
)

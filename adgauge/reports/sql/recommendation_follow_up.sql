SELECT r.stats_date, r.sku, optimal_pressure,
       lag(optimal_pressure) OVER (PARTITION BY r.sku ORDER BY r.stats_date) AS previous_optimal,
       count(pressure) AS ad_days, avg(pressure) AS mean_pressure,
       avg(abs(pressure - optimal_pressure)) AS mean_distance
FROM recommendations r
LEFT JOIN ad_days a ON a.sku = r.sku AND a.stats_date - r.stats_date BETWEEN 1 AND 7
GROUP BY r.stats_date, r.sku, optimal_pressure

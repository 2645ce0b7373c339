SELECT customer_key, sku, count(*) AS day_count, min(advised) AS lowest_pressure, max(advised) AS highest_pressure,
       avg(distance) AS mean_move, count(*) FILTER (distance >= 10) AS jumps
FROM (
    SELECT customer_key, sku, b.optimal_pressure AS advised,
           abs(advised - lag(advised) OVER (PARTITION BY customer_key, sku ORDER BY stats_date)) AS distance
    FROM backfill_recommendations b
)
GROUP BY ALL

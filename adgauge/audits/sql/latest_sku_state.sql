SELECT DISTINCT ON (customer_key, sku)
       customer_key, sku, stats_date, id, name, position_category, ordered_units,
       count(*) OVER (PARTITION BY customer_key, sku) AS selling_days,
       (max(stats_date) OVER (PARTITION BY customer_key) - stats_date)::INTEGER AS days_stale
FROM selling_days
ORDER BY stats_date DESC

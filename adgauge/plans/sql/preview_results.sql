SELECT * FROM recommendations ORDER BY stats_date, sku LIMIT 10

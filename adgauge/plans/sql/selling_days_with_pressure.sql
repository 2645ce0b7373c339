SELECT s.*, coalesce(a.pressure, 0) AS pressure, a.date_load AS ad_loaded_at
FROM selling_days s
LEFT JOIN ad_days a USING (customer_key, sku, stats_date)

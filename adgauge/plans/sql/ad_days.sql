SELECT DISTINCT ON (customer_key, sku, stats_date) *
FROM usable_ad_loads
ORDER BY date_load DESC, expences, revenue

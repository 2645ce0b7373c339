SELECT DISTINCT ON (customer_key, sku, stats_date) *
FROM valid_funnel_rows
ORDER BY position_category, id

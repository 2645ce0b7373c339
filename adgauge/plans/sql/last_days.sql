SELECT DISTINCT ON (customer_key, sku) *
FROM history_features
ORDER BY stats_date DESC

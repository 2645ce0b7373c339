SELECT DISTINCT ON (customer_key, product_id)
       customer_key, product_id AS sku, offer_id, price AS morning_price_unchanged,
       -3 AS price_elasticity_conversion_views_to_order
FROM price_history
ORDER BY created_at, price, offer_id

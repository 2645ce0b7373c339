SELECT customer_key, product_id AS sku, created_at, min(price) AS price
FROM price_history
GROUP BY ALL

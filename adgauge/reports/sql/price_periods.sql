WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_key, sku ORDER BY created_at)
              - row_number() OVER (PARTITION BY customer_key, sku, price ORDER BY created_at) AS island
    FROM observed_prices
)
SELECT customer_key, sku, min(created_at) AS valid_from, lead(min(created_at)) OVER in_time AS valid_to,
       price, lag(price) OVER in_time AS previous_price, count(*) AS observations
FROM islands
GROUP BY customer_key, sku, price, island
WINDOW in_time AS (PARTITION BY customer_key, sku ORDER BY min(created_at))

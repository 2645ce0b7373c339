WITH RECURSIVE links AS (
    SELECT customer_key, sku, offer_id FROM products
    UNION SELECT customer_key, product_id, offer_id FROM price_history
    UNION SELECT customer_key, marketplace_product_id, sku FROM unit_costs
), reachable AS (
    SELECT DISTINCT customer_key, sku, sku AS member FROM links
    UNION
    SELECT r.customer_key, r.sku, other.sku
    FROM reachable r
    JOIN links own ON own.customer_key = r.customer_key AND own.sku = r.member
    JOIN links other ON other.customer_key = r.customer_key AND other.offer_id = own.offer_id
)
SELECT r.customer_key, r.sku, min(member) AS group_sku, count(DISTINCT member) AS group_size,
       count(DISTINCT offer_id) AS code_count
FROM reachable r
JOIN links l ON l.customer_key = r.customer_key AND l.sku = r.member
GROUP BY ALL

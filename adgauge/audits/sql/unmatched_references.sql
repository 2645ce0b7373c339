SELECT *
FROM (
    SELECT customer_key, sku, funnel_rows,
           type_id IS NULL AS no_product,
           type_id IS NOT NULL AND type_id NOT IN (SELECT type_id FROM categories) AS no_category,
           NOT EXISTS (FROM price_history h WHERE h.customer_key = f.customer_key AND product_id = f.sku)
               AS no_price,
           NOT EXISTS (
               FROM unit_costs c WHERE c.customer_key = f.customer_key AND marketplace_product_id = f.sku
           ) AS no_cost,
           customer_key NOT IN (SELECT customer_key FROM sellers) AS no_seller
    FROM (SELECT customer_key, sku, count(*) AS funnel_rows FROM sales_funnel GROUP BY ALL) f
    LEFT JOIN products USING (customer_key, sku)
)
WHERE no_product OR no_category OR no_price OR no_cost OR no_seller

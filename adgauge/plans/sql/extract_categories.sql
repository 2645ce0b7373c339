SELECT customer_key, sku, offer_id, category_1_name, category_2_name, type_name
FROM products
LEFT JOIN categories USING (type_id)

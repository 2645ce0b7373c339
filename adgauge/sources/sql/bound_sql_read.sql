SELECT call_no, h.customer_key, product_id, h.offer_id, price, created_at, type_id
FROM (VALUES (1, 'SL_7001'), (2, 'SL_7001'' OR ''1''=''1')) AS calls (call_no, seller)
JOIN price_history h ON h.customer_key = seller
LEFT JOIN products p ON p.sku = product_id AND p.customer_key = seller
WHERE created_at >= TIMESTAMP '2025-12-01'

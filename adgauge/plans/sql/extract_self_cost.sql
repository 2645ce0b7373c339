SELECT DISTINCT ON (customer_key, offer_id) customer_key, sku, offer_id, unit_cost_price
FROM unit_costs AS loads (sku, offer_id, unit_cost_price, date_load, customer_key)
ORDER BY date_load, unit_cost_price, sku

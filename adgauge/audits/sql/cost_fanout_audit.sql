SELECT o.*, coalesce(units, 0) AS true_units, true_units * offer_count AS mart_units
FROM (
    SELECT customer_key, sku, count(*) AS offer_count, list(offer_id ORDER BY offer_id) AS offer_ids,
           min(unit_cost_price) AS min_cost, max(unit_cost_price) AS max_cost
    FROM extract_self_cost
    GROUP BY ALL
) o
LEFT JOIN (SELECT customer_key, sku, sum(ordered_units)::BIGINT AS units FROM selling_days GROUP BY ALL)
    USING (customer_key, sku)
WHERE offer_count > 1

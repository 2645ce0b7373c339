SELECT (3 - bit_count(grouping(category_1_name, category_2_name, type_name)))::INTEGER AS depth,
       category_1_name, category_2_name, type_name, count(DISTINCT sku) AS sku_count,
       sum(hits_view_search)::BIGINT AS impressions, sum(hits_tocart)::BIGINT AS carts,
       sum(ordered_units)::BIGINT AS units, sum(revenue)::DECIMAL(28, 4) AS revenue,
       carts / nullif(impressions, 0) AS cart_rate, units / nullif(carts, 0) AS order_rate
FROM selling_days
LEFT JOIN extract_categories USING (customer_key, sku)
GROUP BY ROLLUP (category_1_name, category_2_name, type_name)
HAVING count(*) > 0

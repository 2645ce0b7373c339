SELECT sku, stats_date, count(*) AS line_count,
       max(COLUMNS(['cr1', 'cr2', 'advertising_budget_today', 'advertising_pressure_today'])),
       coalesce(sum(search_and_catalog_impressions), 0) AS search_and_catalog_impressions,
       avg(search_and_catalog_position) AS search_and_catalog_position,
       coalesce(sum(added_to_cart_total), 0) AS added_to_cart_total,
       max(COLUMNS(['product_price', 'unit_cost_price', 'unit_margin', 'redemption_prct']))
FROM normalize_uploads
WHERE stats_date IS NOT NULL
GROUP BY sku, stats_date

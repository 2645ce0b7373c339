SELECT f.id, f.customer_key, f.sku, f.date_period,
       CASE
           WHEN f.position_category IS NULL THEN 'no_position'
           WHEN f.ordered_units <= 0 THEN 'no_orders'
           WHEN f.conv_tocart IS NULL THEN 'no_conversion'
           WHEN f.id = s.id THEN 'used'
           ELSE 'outranked'
       END AS fate,
       s.id AS used_id
FROM sales_funnel f
LEFT JOIN selling_days s ON s.customer_key = f.customer_key AND s.sku = f.sku AND s.stats_date = f.date_period

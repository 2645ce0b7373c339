SELECT customer_key,
       (CASE WHEN pressure <= 0 THEN 0 WHEN pressure > 100 THEN 110 ELSE (pressure + 9) // 10 * 10 END)::INTEGER
           AS band,
       count(*) AS day_count, count(DISTINCT sku) AS sku_count,
       avg(position_category) AS mean_position, avg(hits_view_search) AS mean_impressions,
       sum(hits_tocart) / nullif(sum(hits_view_search), 0) AS cart_rate,
       sum(ordered_units) / nullif(sum(hits_tocart), 0) AS order_rate
FROM selling_days_with_pressure
GROUP BY ALL

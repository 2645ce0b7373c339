SELECT d.customer_key, d.sku, d.stats_date,
       max(e.pressure) FILTER (e.stats_date = d.stats_date - 1) AS old_pressure, d.pressure AS new_pressure,
       avg(e.position_category) FILTER (e.stats_date < d.stats_date) AS position_before,
       avg(e.position_category) FILTER (e.stats_date >= d.stats_date) AS position_after,
       avg(e.ordered_units) FILTER (e.stats_date < d.stats_date) AS units_before,
       avg(e.ordered_units) FILTER (e.stats_date >= d.stats_date) AS units_after
FROM selling_days_with_pressure d
JOIN selling_days_with_pressure e ON e.customer_key = d.customer_key AND e.sku = d.sku
    AND e.stats_date - d.stats_date BETWEEN -5 AND 4
GROUP BY d.customer_key, d.sku, d.stats_date, d.pressure
HAVING abs(new_pressure - old_pressure) >= 10

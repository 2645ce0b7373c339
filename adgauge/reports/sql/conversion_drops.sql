SELECT d.customer_key, d.sku, d.stats_date, d.conv_tocart,
       count(*)::INTEGER AS history_days, avg(e.conv_tocart) AS history_mean
FROM selling_days d
JOIN selling_days e ON e.customer_key = d.customer_key AND e.sku = d.sku
    AND d.stats_date - e.stats_date BETWEEN 1 AND 15
GROUP BY d.customer_key, d.sku, d.stats_date, d.conv_tocart
HAVING count(*) >= 5 AND 2 * count(*) * d.conv_tocart < sum(e.conv_tocart)

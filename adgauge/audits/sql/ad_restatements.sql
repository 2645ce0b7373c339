WITH first_loads AS (
    SELECT DISTINCT ON (customer_key, sku, stats_date)
           *, count(DISTINCT date_load) OVER (PARTITION BY customer_key, sku, stats_date) AS load_count
    FROM usable_ad_loads
    ORDER BY date_load, expences, revenue
)
SELECT customer_key, sku, stats_date, load_count, f.date_load AS first_load, a.date_load AS final_load,
       f.pressure AS first_pressure, a.pressure AS final_pressure,
       (a.expences - f.expences)::DECIMAL(19, 4) AS expences_change,
       (a.revenue - f.revenue)::DECIMAL(19, 4) AS revenue_change
FROM first_loads f
JOIN ad_days a USING (customer_key, sku, stats_date)
WHERE f.pressure <> a.pressure

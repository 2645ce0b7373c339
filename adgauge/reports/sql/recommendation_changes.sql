SELECT customer_key, o.sku, o.stats_date, o.optimal_pressure,
       r.stats_date AS stored_date, r.optimal_pressure AS stored_pressure,
       (o.optimal_pressure - r.optimal_pressure)::DOUBLE AS pressure_change,
       CASE sign(pressure_change) WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' WHEN 0 THEN 'same' ELSE 'new' END
           AS status
FROM optimal_pressure o
ASOF LEFT JOIN recommendations r ON r.sku = o.sku AND o.stats_date >= r.stats_date

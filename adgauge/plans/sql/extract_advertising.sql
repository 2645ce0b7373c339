SELECT customer_key, sku, stats_date,
       expences::DOUBLE / revenue::DOUBLE AS advertising_budget_today,
       pressure AS advertising_pressure_today
FROM ad_days

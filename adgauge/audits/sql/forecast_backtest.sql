WITH errors AS (
    SELECT customer_key,
           expected_position - d.search_and_catalog_position AS position,
           expected_impressions - d.search_and_catalog_impressions AS impressions,
           expected_cr1 - d.cr1 AS cr1, expected_cr2 - d.cr2 AS cr2,
           expected_orders - d.units_ordered AS orders
    FROM daily_scenarios
    JOIN daily_metrics d USING (customer_key, sku, stats_date)
    SEMI JOIN (SELECT customer_key, sku, stats_date + 1 AS stats_date FROM daily_metrics)
        USING (customer_key, sku, stats_date)
    WHERE purpose = 'actual'
)
SELECT customer_key, target, count(*) AS day_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM (UNPIVOT errors ON COLUMNS(* EXCLUDE (customer_key)) INTO NAME target VALUE miss)
GROUP BY ALL

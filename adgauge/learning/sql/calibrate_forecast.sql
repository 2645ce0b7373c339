WITH changes AS (
    SELECT d.customer_key, d.advertising_pressure_today - e.advertising_pressure_today AS x,
           d.search_and_catalog_position - e.search_and_catalog_position AS position,
           ln(greatest(1, d.search_and_catalog_impressions)) - ln(greatest(1, e.search_and_catalog_impressions))
               AS log_impressions,
           d.cr1 - e.cr1 AS cr1, d.cr2 - e.cr2 AS cr2
    FROM daily_metrics d
    JOIN daily_metrics e ON e.customer_key = d.customer_key AND e.sku = d.sku AND e.stats_date = d.stats_date - 1
), fitted AS (
    SELECT *, sum(x * y) OVER fit / nullif(sum(x * x) OVER fit, 0) AS slope
    FROM (UNPIVOT changes ON COLUMNS(* EXCLUDE (customer_key, x)) INTO NAME target VALUE y)
    WINDOW fit AS (PARTITION BY customer_key, target)
)
SELECT customer_key, target, count(*) AS pair_count, slope, sqrt(avg((y - slope * x) ** 2)) AS rmse
FROM fitted
GROUP BY customer_key, target, slope

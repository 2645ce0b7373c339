WITH series AS (
    UNPIVOT (
        SELECT customer_key, sku, stats_date, cr1, cr2, search_and_catalog_position,
               advertising_budget_today AS advertising_budget,
               advertising_pressure_today AS advertising_pressure,
               search_and_catalog_impressions AS impressions, added_to_cart_total AS added_to_cart
        FROM daily_metrics
    ) ON COLUMNS(* EXCLUDE (customer_key, sku, stats_date)) INTO NAME stem VALUE reading
), spans AS (
    SELECT unnest([
               'cr1', 'cr2', 'advertising_budget', 'advertising_pressure', 'impressions',
               'search_and_catalog_position', 'added_to_cart'
           ]) AS stem, 'yesterday' AS suffix, 1 AS furthest, 1 AS nearest
    UNION ALL
    SELECT unnest(['cr1', 'cr2', 'impressions']), 'm' || k, k, k
    FROM unnest([2, 9, 10, 11, 12, 13, 14]) AS lags (k)
    UNION ALL
    SELECT unnest(['cr1', 'cr2']), 'avg' || n, n, 1
    FROM unnest([5, 15, 30]) AS means (n)
), pairs AS (
    SELECT d.stem || '_' || suffix AS feature, d.reading AS today, avg(e.reading) AS past
    FROM series d
    JOIN spans USING (stem)
    LEFT JOIN series e ON e.customer_key = d.customer_key AND e.sku = d.sku AND e.stem = d.stem
        AND d.stats_date - e.stats_date BETWEEN nearest AND furthest
    GROUP BY feature, today, d.customer_key, d.sku, d.stats_date
)
SELECT feature, count(past) AS observed_rows, count(today) - count(past) AS fallback_rows,
       avg(abs(past - today)) AS mean_abs_error,
       CASE WHEN count(DISTINCT past) > 1 AND count(DISTINCT today) FILTER (past IS NOT NULL) > 1
            THEN corr(past, today) END AS correlation
FROM (SELECT stem || '_' || suffix AS feature FROM spans)
LEFT JOIN pairs USING (feature)
GROUP BY feature

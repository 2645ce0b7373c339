WITH last_uploads AS (
    SELECT DISTINCT ON (sku) *, coalesce(product_price, 0) AS price
    FROM upload_history
    JOIN rollup_uploads USING (sku, stats_date)
    ORDER BY stats_date DESC
)
SELECT DISTINCT ON (sku) * EXCLUDE (revenue)
FROM (
    SELECT sku, stats_date, advertising_pressure_today AS current_pressure, p::INTEGER AS optimal_pressure,
           greatest(1, coalesce(search_and_catalog_position_yesterday, 0)
                       - (p - coalesce(advertising_pressure_yesterday, 0)) * 0.85) AS expected_position,
           greatest(1, impressions_yesterday) * (1 + p / 180)
               * (1 + greatest(0, 100 - expected_position) / 250) AS expected_impressions,
           least(1, coalesce(list_avg([cr1_avg15, cr1_avg5, cr1_yesterday, cr1]), 0) + p * 0.00035e0)
               AS expected_cr1,
           greatest(0, coalesce(list_avg([cr2_avg15, cr2_avg5, cr2_yesterday, cr2]), 0) - p * 0.00005e0)
               AS expected_cr2,
           expected_impressions * expected_cr1 * expected_cr2 AS expected_orders,
           expected_orders * price * coalesce(nullif(redemption_prct, 0), 1) AS revenue,
           revenue - revenue * p / 100
               - expected_orders * if(unit_cost_price > 0, unit_cost_price, price - coalesce(unit_margin, 0))
               AS expected_profit
    FROM (SELECT *, unnest(range(101)) AS p FROM last_uploads)
)
ORDER BY expected_profit DESC, optimal_pressure

SELECT DISTINCT ON (customer_key, sku) * EXCLUDE (revenue)
FROM (
    SELECT customer_key, sku, stats_date, offer_id,
           advertising_pressure_today AS current_pressure, p::INTEGER AS optimal_pressure,
           0.9 * search_and_catalog_position_yesterday + 0.1 * search_and_catalog_position
               - 0.6e0 * (p - advertising_pressure_yesterday) AS expected_position,
           greatest(1, impressions_yesterday) * (1 + p / 180)
               * (1 + greatest(0, 100 - expected_position) / 250) AS expected_impressions,
           greatest(0, least(1, 0.7 * cr1_avg30 + 0.3 * cr1_m14 + 0.0003e0 * p - 0.000013 * expected_position))
               AS expected_cr1,
           greatest(0, least(1, (cr2_avg15 + cr2_avg5 + cr2_yesterday + cr2) / 4 - p * 0.00005e0))
               AS expected_cr2,
           expected_impressions * expected_cr1 * expected_cr2 AS expected_orders,
           expected_orders * product_price * redemption_prct AS revenue,
           revenue - revenue * p / 100 - expected_orders
               * (if(unit_cost_price > 0, unit_cost_price, product_price - unit_margin) + 0.5)
               AS expected_profit
    FROM (SELECT *, unnest(range(101)) AS p FROM last_days)
)
ORDER BY expected_profit DESC, optimal_pressure

WITH slopes AS (
    SELECT customer_key, map(list(target), list(slope)) AS per_point
    FROM calibrate_forecast
    WHERE pair_count >= 30 AND slope IS NOT NULL
    GROUP BY customer_key
), scored AS (
    SELECT customer_key, sku, stats_date, offer_id, advertising_pressure_today AS current_pressure,
           p::INTEGER AS optimal_pressure,
           p - least(100, greatest(0, advertising_pressure_yesterday)) AS step,
           greatest(1, search_and_catalog_position_yesterday + per_point['position'] * step) AS expected_position,
           greatest(1, impressions_yesterday) * exp(per_point['log_impressions'] * step) AS expected_impressions,
           greatest(0, least(1, usual_cr1 + per_point['cr1'] * step)) AS expected_cr1,
           greatest(0, least(1, usual_cr2 + per_point['cr2'] * step)) AS expected_cr2,
           expected_impressions * expected_cr1 * expected_cr2 AS expected_orders,
           expected_orders * product_price * redemption_prct AS revenue,
           revenue - revenue * p / 100 - expected_orders * unit_cost AS expected_profit
    FROM candidate_pressures
    JOIN slopes USING (customer_key)
    WHERE is_last_day AND purpose = 'grid'
), measured AS (
    SELECT DISTINCT ON (customer_key, sku) * EXCLUDE (step, revenue), 'measured' AS slopes
    FROM scored
    ORDER BY expected_profit DESC, optimal_pressure
)
SELECT * FROM measured
UNION ALL BY NAME
SELECT *, 'built_in' AS slopes FROM optimal_pressure ANTI JOIN slopes USING (customer_key)

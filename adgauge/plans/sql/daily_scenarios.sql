SELECT *, p::INTEGER AS candidate_pressure, advertising_pressure_today AS current_pressure,
       greatest(1, search_and_catalog_position_yesterday - (p - advertising_pressure_yesterday) * 0.85e0)
           AS expected_position,
       greatest(1, impressions_yesterday) * (1 + greatest(0, p) / 180)
           * (1 + greatest(0, 100 - expected_position) / 250) AS expected_impressions,
       greatest(0, least(1, usual_cr1 + p * 0.00035e0)) AS expected_cr1,
       greatest(0, least(1, usual_cr2 - p * 0.00005e0)) AS expected_cr2,
       expected_impressions * expected_cr1 * expected_cr2 AS expected_orders,
       expected_orders * product_price * redemption_prct AS expected_revenue,
       expected_revenue * p / 100 AS ad_cost,
       expected_revenue - ad_cost - expected_orders * unit_cost AS expected_profit
FROM candidate_pressures

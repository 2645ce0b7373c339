SELECT customer_key, sku, stats_date, p::INTEGER AS candidate_pressure,
       search_and_catalog_position - 0.5e0 * (p - advertising_pressure_today) AS expected_position,
       (0.6e0 * impressions_yesterday + 0.4e0 * impressions_m14) * (1 + p / 150) - 2 * expected_position
           AS expected_impressions,
       greatest(0, least(1, 0.5 * cr1_avg30 + 0.5 * cr1_m2 + 0.0002e0 * p)) AS expected_cr1,
       greatest(0, least(1, 1.1 * cr2_avg15 - 0.3 * expected_cr1)) AS expected_cr2,
       greatest(0, expected_impressions * expected_cr1 * expected_cr2) AS expected_orders
FROM (SELECT *, unnest(range(101)) AS p FROM last_days)

-- Every day at every pressure that some report asks about. `purpose` says which list it is from.
SELECT *, unnest(
           list_transform(range(101), lambda p: {purpose: 'grid', slot: p + 1, p: p})
           || list_transform([-10, 0, 5, 25, 25, 60, 150], lambda p, i: {purpose: 'custom', slot: i, p: p})
           || list_transform(
               range(if(is_last_day, 21, 0)),
               lambda i: {purpose: 'nearby', slot: i + 1, p: advertising_pressure_today + i - 10}
           )
           || [{purpose: 'actual', slot: 1, p: advertising_pressure_today}],
           recursive := true
       )
FROM (
    SELECT customer_key, sku, stats_date, offer_id, advertising_pressure_today,
           stats_date = max(stats_date) OVER (PARTITION BY customer_key, sku) AS is_last_day,
           search_and_catalog_position_yesterday, advertising_pressure_yesterday, impressions_yesterday,
           (cr1_avg15 + cr1_avg5 + cr1_yesterday + cr1) / 4 AS usual_cr1,
           (cr2_avg15 + cr2_avg5 + cr2_yesterday + cr2) / 4 AS usual_cr2,
           product_price, unit_margin, redemption_prct,
           if(unit_cost_price > 0, unit_cost_price, product_price - unit_margin) AS goods_cost,
           goods_cost + base_fixed_cost_per_unit AS unit_cost
    FROM history_features
)

SELECT *,
       coalesce(max(cr1) OVER lag1, cr1) AS cr1_yesterday,
       coalesce(max(cr2) OVER lag1, cr2) AS cr2_yesterday,
       coalesce(max(advertising_budget_today) OVER lag1, advertising_budget_today)
           AS advertising_budget_yesterday,
       coalesce(max(advertising_pressure_today) OVER lag1, advertising_pressure_today)
           AS advertising_pressure_yesterday,
       coalesce(max(search_and_catalog_impressions) OVER lag1, search_and_catalog_impressions)
           AS impressions_yesterday,
       coalesce(max(search_and_catalog_position) OVER lag1, search_and_catalog_position)
           AS search_and_catalog_position_yesterday,
       coalesce(max(added_to_cart_total) OVER lag1, added_to_cart_total) AS added_to_cart_yesterday,
       coalesce(max(cr1) OVER lag2, cr1) AS cr1_m2,
       coalesce(max(cr2) OVER lag2, cr2) AS cr2_m2,
       coalesce(max(search_and_catalog_impressions) OVER lag2, search_and_catalog_impressions)
           AS impressions_m2,
       coalesce(max(cr1) OVER lag9, cr1) AS cr1_m9,
       coalesce(max(cr2) OVER lag9, cr2) AS cr2_m9,
       coalesce(max(search_and_catalog_impressions) OVER lag9, search_and_catalog_impressions)
           AS impressions_m9,
       coalesce(max(cr1) OVER lag10, cr1) AS cr1_m10,
       coalesce(max(cr2) OVER lag10, cr2) AS cr2_m10,
       coalesce(max(search_and_catalog_impressions) OVER lag10, search_and_catalog_impressions)
           AS impressions_m10,
       coalesce(max(cr1) OVER lag11, cr1) AS cr1_m11,
       coalesce(max(cr2) OVER lag11, cr2) AS cr2_m11,
       coalesce(max(search_and_catalog_impressions) OVER lag11, search_and_catalog_impressions)
           AS impressions_m11,
       coalesce(max(cr1) OVER lag12, cr1) AS cr1_m12,
       coalesce(max(cr2) OVER lag12, cr2) AS cr2_m12,
       coalesce(max(search_and_catalog_impressions) OVER lag12, search_and_catalog_impressions)
           AS impressions_m12,
       coalesce(max(cr1) OVER lag13, cr1) AS cr1_m13,
       coalesce(max(cr2) OVER lag13, cr2) AS cr2_m13,
       coalesce(max(search_and_catalog_impressions) OVER lag13, search_and_catalog_impressions)
           AS impressions_m13,
       coalesce(max(cr1) OVER lag14, cr1) AS cr1_m14,
       coalesce(max(cr2) OVER lag14, cr2) AS cr2_m14,
       coalesce(max(search_and_catalog_impressions) OVER lag14, search_and_catalog_impressions)
           AS impressions_m14,
       coalesce(avg(cr1) OVER last5, cr1) AS cr1_avg5,
       coalesce(avg(cr2) OVER last5, cr2) AS cr2_avg5,
       coalesce(avg(cr1) OVER last15, cr1) AS cr1_avg15,
       coalesce(avg(cr2) OVER last15, cr2) AS cr2_avg15,
       coalesce(avg(cr1) OVER last30, cr1) AS cr1_avg30,
       coalesce(avg(cr2) OVER last30, cr2) AS cr2_avg30
FROM daily_metrics
WINDOW days AS (PARTITION BY customer_key, sku ORDER BY stats_date - DATE '1970-01-01'),
       lag1 AS (days RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
       lag2 AS (days RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING),
       lag9 AS (days RANGE BETWEEN 9 PRECEDING AND 9 PRECEDING),
       lag10 AS (days RANGE BETWEEN 10 PRECEDING AND 10 PRECEDING),
       lag11 AS (days RANGE BETWEEN 11 PRECEDING AND 11 PRECEDING),
       lag12 AS (days RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING),
       lag13 AS (days RANGE BETWEEN 13 PRECEDING AND 13 PRECEDING),
       lag14 AS (days RANGE BETWEEN 14 PRECEDING AND 14 PRECEDING),
       last5 AS (days RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING),
       last15 AS (days RANGE BETWEEN 15 PRECEDING AND 1 PRECEDING),
       last30 AS (days RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)

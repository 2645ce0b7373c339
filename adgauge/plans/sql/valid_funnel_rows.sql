SELECT * RENAME (date_period AS stats_date)
FROM sales_funnel
WHERE ordered_units > 0 AND position_category IS NOT NULL AND conv_tocart IS NOT NULL

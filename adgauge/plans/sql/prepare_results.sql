WITH numerals AS (
    SELECT line_id, run_id, stats_date, sku, offer_id,
           regexp_extract(COLUMNS('_pressure$|^expected_'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
    FROM result_uploads
), typed AS (
    SELECT line_id, run_id,
           try_cast(regexp_extract(stats_date, '^(\d{4}-\d{2}-\d{2})($|[ T])', 1) AS DATE) AS stats_date,
           sku, offer_id,
           try_cast(COLUMNS('_pressure$') AS DECIMAL(10, 4)),
           try_cast(expected_position AS DECIMAL(12, 4)) AS expected_position,
           try_cast(expected_impressions AS DECIMAL(18, 4)) AS expected_impressions,
           try_cast(COLUMNS('^expected_cr') AS DECIMAL(12, 9)),
           try_cast(COLUMNS(['expected_orders', 'expected_profit']) AS DECIMAL(18, 4))
    FROM numerals
), judged AS (
    SELECT *, CASE
               WHEN stats_date IS NULL THEN 'date'
               WHEN sku IS NULL THEN 'sku'
               WHEN current_pressure + optimal_pressure + expected_position + expected_impressions
                    + expected_orders + expected_profit IS NULL OR expected_cr1 + expected_cr2 IS NULL THEN 'figure'
               WHEN count(*) OVER (PARTITION BY run_id, stats_date, sku) > 1 THEN 'repeated_key'
           END AS fault
    FROM typed
)
SELECT *, count(fault) OVER (PARTITION BY run_id) = 0 AS run_accepted
FROM judged

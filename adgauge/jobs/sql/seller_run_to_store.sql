-- A double is rounded as the shortest numeral that stands for it, hence the casts to text.
WITH rounded AS (
    SELECT stats_date, sku, offer_id,
           try_cast(COLUMNS('_pressure$') AS DECIMAL(10, 4)),
           try_cast(expected_position::VARCHAR AS DECIMAL(12, 4)) AS expected_position,
           try_cast(expected_impressions::VARCHAR AS DECIMAL(18, 4)) AS expected_impressions,
           try_cast(COLUMNS('^expected_cr')::VARCHAR AS DECIMAL(12, 9)),
           try_cast(COLUMNS(['expected_orders', 'expected_profit'])::VARCHAR AS DECIMAL(18, 4))
    FROM optimal_pressure
    WHERE customer_key = 'SL_7001'
), saved AS (
    SELECT *
    FROM rounded
    WHERE (SELECT count(*) FROM rounded)
        = (SELECT count(*) FROM rounded WHERE COLUMNS('_pressure$|^expected_') IS NOT NULL)
), stored AS (
    SELECT s.*, if(r.id IS NULL, 'inserted', 'updated') AS action, r.id, r.created_at
    FROM saved s
    LEFT JOIN recommendations r USING (stats_date, sku)
    UNION ALL BY NAME
    SELECT *, 'kept' AS action
    FROM recommendations
    ANTI JOIN saved USING (stats_date, sku)
)
SELECT stats_date, sku, offer_id, COLUMNS('_pressure$|^expected_')::DOUBLE,
       action, id AS kept_id, created_at AS kept_created_at
FROM stored

WITH delays AS (
    SELECT 'sales_funnel' AS table_name, customer_key, (date_load::DATE - date_period)::INTEGER AS delay
    FROM sales_funnel
    UNION ALL
    SELECT 'ad_stats', customer_key, (date_load::DATE - date_period)::INTEGER
    FROM ad_stats
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, customer_key ORDER BY delay) AS not_later,
           count(*) OVER (PARTITION BY table_name, customer_key) AS total
    FROM delays
)
SELECT table_name, customer_key, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
       min(delay) FILTER (100 * not_later >= 50 * total) AS median_delay,
       min(delay) FILTER (100 * not_later >= 99 * total) AS p99_delay,
       max(delay) AS max_delay
FROM ranked
GROUP BY ALL

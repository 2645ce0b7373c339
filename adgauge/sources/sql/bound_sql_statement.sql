SELECT customer_key, date_trunc('month', date_period)::DATE AS month_start, count(*) AS row_count,
       sum(COLUMNS(['expences', 'revenue']))::DECIMAL(28, 4)
FROM (
    SELECT * FROM ad_stats WHERE date_period >= DATE '2025-11-01' AND date_period < DATE '2026-01-01'
    UNION ALL
    SELECT * FROM ad_stats WHERE date_period >= DATE '2025-12-01' AND date_period < DATE '2026-03-01'
)
GROUP BY ALL

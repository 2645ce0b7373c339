SELECT *, (gap_end - gap_start + 1)::INTEGER AS gap_days,
       (
           SELECT count(DISTINCT date_period)::INTEGER
           FROM sales_funnel f
           WHERE f.customer_key = g.customer_key AND f.sku = g.sku
             AND date_period BETWEEN gap_start AND gap_end
       ) AS reported_days
FROM (
    SELECT customer_key, sku, stats_date + 1 AS gap_start,
           lead(stats_date) OVER (PARTITION BY customer_key, sku ORDER BY stats_date) - 1 AS gap_end
    FROM selling_days
) g
WHERE gap_start <= gap_end
